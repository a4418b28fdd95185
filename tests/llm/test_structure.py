"""Sharding, spelling variants and conversation repair on made-up rows, against direct computations."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from cropstress.llm import chat_repair, queries, shards, spelling

DOCS = "doc_id long, text string, source string, shard string, _row int"


def documents(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, "theirs", 5) for i, t, s in rows], DOCS)


def test_shards_match_the_mixture(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, f"é{i}" * rng.randrange(9), "hot" if i % 3 == 0 else rng.choice(["a", "b", None])) for i in range(1000)]
    rows += [(5000 + i, "alone", f"s{i}") for i in range(40)] + [rows[0], rows[0], (None, None, "a"), (None, "", None)]
    docs = documents(spark, rows)
    path = f"{tmp_path}/shards"
    shards.write_shards(docs, path)
    got = spark.read.parquet(path).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    per_shard = Counter(r.shard for r in got)
    assert set(per_shard) == set(range(8)) and max(per_shard.values()) - min(per_shard.values()) <= 1
    for shard, n in per_shard.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    for source in ("hot", "a", "b", None):
        counts = [sum(r.shard == k and r.source == source for r in got) for k in range(8)]
        assert max(counts) - min(counts) <= 3
    # sources of one row each do not pile up in one shard
    assert max(Counter(r.shard for r in got if r.text == "alone").values()) < 20
    again = shards.interleaved(shards.with_digests(documents(spark, rows[::-1])).drop("_row"))
    assert Counter((r.doc_id, r.shard, r.slot) for r in again.collect()) == Counter((r.doc_id, r.shard, r.slot) for r in got)


def test_shard_digests(spark, tmp_path):
    rows = [(1, "é b", "a"), (2, None, "a"), (3, "", None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.corpus_shards(spark, str(tmp_path)).collect()}
    assert [(got[i].size, got[i].text_crc32) for i in (1, 2, 3)] == [(5, zlib.crc32("é b".encode())), (1, 0), (1, 0)]
    assert all(r.slot == 0 and r.law == "rows" and r.grown_shard is None for r in got.values())
    assert len({r.shard for r in got.values()}) == 3


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts):
    """Every word's (form, root, n, n_near, form_n), by comparing all pairs."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(7, 10))) for _ in range(150)}
    words |= {"x" * n for n in range(7, 12)} | {"y" * 3000, "y" * 2999, "y" * 1500 + "z" + "y" * 1499, "y" * 2998 + "z"}
    words |= {"language", "langauge", "languages", "lauguage", "wordwordwordwordword", "wordwordwordwordwort", "wordwoordwordwordword"}
    counts = {w: rng.choice([2, 3, 25, 260]) for w in words}
    counts |= {"language": 300, "languages": 25, "langages": 2}
    rows = [(w, "theirs") for w, n in counts.items() for _ in range(n)] + [("lonely word", "x"), ("singleword", "x"), ("short", "x"), ("short", "x"), (None, "x")]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, uid string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = {r.word: tuple(r)[1:] for r in got.collect()}
    assert found == variants(counts) and got.count() == len(counts)
    assert found["langages"][:2] == ("languages", "language")


def test_words_are_whole_runs(spark):
    docs = documents(spark, [(1, "Überall OVERALL1Überall a-b short x" + "é" * 9, "a"), (2, None, "a"), (3, "", "a")])
    assert Counter(r.word for r in spelling.word_runs(docs).collect()) == {"Überall": 2, "overall": 1, "x" + "é" * 9: 1}
    assert spelling.group_variants(spelling.word_runs(docs.limit(0))).count() == 0


def cheapest(rows):
    """(cost, audit, turns) of a conversation by trying every edit; rows are (role, text, fault)."""
    legal = {"": "su", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}

    @cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            for role in set(legal[last]) - {"s"}:
                cost, audit, turns = best(i, role, inserted + 1)
                options.append((cost + 5, "I" + audit, ((full[role], ""), *turns)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, audit, turns = best(i + 1, last, 0)
            options.append((cost + 2, "D" + audit, turns))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role[0] in legal[last]:
                    cost, audit, turns = best(i + 1, role[0], 0)
                    options.append((cost + extra, "K" + audit, ((role, text), *turns)))
                for other in set(legal[last]) - {"s"}:
                    cost, audit, turns = best(i + 1, other, 0)
                    options.append((cost + extra + 1, "R" + audit, ((full[other], text), *turns)))
        return min(options, default=(10**6, "", ()))

    return best(0, "", 0)


def faulty(rows):
    seen, out = set(), []
    for role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "fine"
        seen.add((role, text))
        out.append((role, text, fault))
    return tuple(out)


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_match_trying_every_edit(spark, monkeypatch, block):
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", block)
    # made-up turns, many of them damaged on purpose
    rng = random.Random(3)
    said = ["Yes.", "No!", "why?\n", "cut off", "", " \t", None, "é. ", "Fine."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(said) if rng.random() < 0.6 else f"turn {rng.random()}.", "x")
            for c in range(150) for _ in range(rng.randrange(1, 9))]
    rows += [(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Hi.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    repair = chat_repair.repair_conversations(table)
    texts = {r.conv_id: r.sha256 for r in chat_repair.text_digests(repair.turns).collect()}
    got = {r.conv_id: r for r in repair.report.collect()}
    grouped: dict = {}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] if r[3] is not None else " ")):
        grouped.setdefault(c, []).append((turn, role or " ", " " if text is None else text))
    assert set(got) == set(grouped)
    for c, turns in grouped.items():
        marked = faulty([t[1:] for t in turns])
        numbers = {t[0] for t in turns} - {None}
        initials = [role[0] for role, _, _ in marked]
        assert got[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(sum(f == k for _, _, f in marked) for k in ("blank", "duplicate", "truncated"))
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, left = cheapest(marked)
        assert (got[c].cost, got[c].audit) == (cost, audit), marked
        assert texts.get(c) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest() if left else None)


def test_long_runs_are_unrolled_like_single_turns():
    a = chat_repair.SYMBOLS
    for symbols in (a["u", "fine"] * 9 + a["a", "fine"] * 6, a["a", "truncated"] * 7, a["s", "fine"] + a["o", "fine"] * 5 + a["u", "blank"] * 3):
        rows = tuple((chat_repair.MEANING[s][0].replace("u", "user"), "x", chat_repair.MEANING[s][1]) for s in symbols)
        assert chat_repair.cheapest_edits(symbols) == cheapest(rows)[:2]
    cost, audit = chat_repair.cheapest_edits(a["u", "fine"] * 10**6)
    assert len(audit) == 10**6 and cost == 5 * 10**5


def test_edits_come_in_batches_of_bounded_size(monkeypatch):
    fine = chat_repair.SYMBOLS["u", "fine"] + chat_repair.SYMBOLS["a", "fine"]
    columns = {"start": [0, 4, 5], "symbols": [fine * 2, fine[:1], fine], "audit": ["KKKK", "KI", "DD"]}
    whole = pa.Table.from_batches(chat_repair._turn_edits(iter([pa.RecordBatch.from_pydict(columns)])))
    assert whole.to_pydict() == {"place": list(range(7)), "written": ["S", "S", "S", "S", "Sa", "", ""]}
    monkeypatch.setattr(chat_repair, "EDIT_ROWS", 3)
    parts = list(chat_repair._turn_edits(iter([pa.RecordBatch.from_pydict(columns)])))
    assert [len(p) for p in parts] == [3, 3, 1] and pa.Table.from_batches(parts).to_pydict() == whole.to_pydict()


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert shards.interleaved(shards.with_digests(empty)).count() == 0
    conversations = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repair = chat_repair.repair_conversations(conversations)
    assert repair.report.count() == 0 and chat_repair.text_digests(repair.turns).count() == 0
