"""Document operators on small made-up rows, against direct computations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropstress.llm import line_dedup, personal_data, quality, queries, source_mix, text_join
from cropstress.llm.documents import TEXT_HASH

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, bucket int"


def table(spark, rows):
    """Documents (id, text, source) with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", s, 0, "theirs", 5) for i, t, s in rows], SCHEMA)


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [sentence(rng, 60) for _ in range(6)]
    near = texts[0].split()
    near[30] = "changed"
    passage = sentence(rng, 30) + "\n" + sentence(rng, 25)
    odd = [
        (1, texts[0], "a"), (2, texts[0], "a"), (3, " ".join(near), "b"), (4, texts[1], None),
        (5, None, "a"), (6, "", "b"), (7, " \n\t", "b"), (8, "two words", "a"), (9, "two  words", "c"),
        (10, texts[2] + "\n" + passage, "c"), (11, texts[3] + "\n" + passage + "\n" + texts[4], "a"),
        (12, passage + "\n" + passage, None), (None, texts[5], "b"), (None, texts[2], "b"), (4, texts[1], None),
    ]
    return odd + [(20, sentence(rng, 20000), "a")]


def shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, rows):
    found = text_join.near_duplicates(table(spark, rows)).collect()
    links = Counter()
    for (i, a), (j, b) in combinations([(k, shingles(t)) for k, (_, t, _) in enumerate(rows)], 2):
        if a and b and len(a & b) >= 0.8 * len(a | b):
            links[i] += 1
            links[j] += 1
    want = Counter((doc_id, links[k]) for k, (doc_id, _, _) in enumerate(rows))
    assert Counter((r.doc_id, r.n_links) for r in found) == want
    assert {r.doc_id: r.class_id for r in found}[3] == 1
    left = text_join.one_of_each_class(table(spark, rows))
    assert left.columns == table(spark, rows).columns
    assert {r.doc_id for r in left.collect()} >= {1, 4, 5, 6, 7, 8, 20} and left.where("doc_id IN (2, 3, 9)").count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(1)
    base = sentence(rng, 100).split()
    rows = [(i, " ".join([*base[:50], f"x{i}", *base[51:]]), "a") for i in range(60)]
    whole = {r.doc_id: r.n_links for r in text_join.near_duplicates(table(spark, rows)).collect()}
    monkeypatch.setattr(text_join, "BLOCK_ROWS", 7)
    split = {r.doc_id: r.n_links for r in text_join.near_duplicates(table(spark, rows)).collect()}
    assert whole == split == dict.fromkeys(range(60), 59)


def test_a_pair_is_dropped_only_when_it_can_hardly_reach_the_threshold():
    needed = text_join.least_matches()
    assert needed[text_join.VALUES] < 0.8 * text_join.VALUES
    assert all(m / n < 0.8 for n, m in needed.items()) and list(needed.values()) == sorted(needed.values())


def test_dropped_pairs_are_never_compared():
    sets = [np.array([1, 2, 3, 9], np.uint64), np.array([1, 2, 3, 4], np.uint64), np.array([2, 3], np.uint64)]
    wanted = np.array([[False, True, False], [True, False, False], [False, False, False]])
    assert text_join.overlaps(sets, sets, wanted).tolist() == [[0, 3, 0], [3, 0, 0], [0, 0, 0]]


def test_later_copies_of_long_runs_go(spark, rows):
    docs = table(spark, rows)
    got = line_dedup.without_repeated_lines(table(spark, rows))
    assert got.columns == [*docs.columns, "n_removed_lines"] and got.count() == len(rows)
    texts = {r.doc_id: r.text for r in got.collect() if r.doc_id is not None}
    assert texts[5] is None and texts[1] == rows[0][1] and texts[2] == "" and texts[11].count("\n") == 1
    # a missing id comes first, so document 10 loses the line it shares with one
    assert {r.doc_id: r.n_removed_lines for r in got.collect() if r.n_removed_lines} == {2: 1, 10: 1, 11: 2, 12: 4}


def test_line_dedup_on_random_lines(spark):
    rng = random.Random(3)
    lines = [sentence(rng, n) for n in (1, 2, 3, 4, 5, 6)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(12))), "a") for i in range(80)]
    docs = table(spark, rows)
    rows = [(i, t, 0) for i, t, _ in rows]
    got = {r.doc_id: r.n_removed_lines for r in line_dedup.without_repeated_lines(docs, min_words=9).collect()}
    first: dict = {}
    for i, text, _ in rows:
        found, gone = text.split("\n") if text else [], set()
        words = lambda a, b: len(WORD.findall(" ".join(found[a:b])))
        for a in range(len(found)):
            for b in range(a + 1, len(found) + 1):
                # runs that are long enough, but not without their last or first line
                if words(a, b) >= 9 and (words(a, b - 1) < 9 or words(a + 1, b) < 9):
                    doc, start = first.setdefault(tuple(found[a:b]), (i, a))
                    if doc != i or a >= start + b - a:
                        gone |= set(range(a, b))
        assert got[i] == len(gone), i


def test_a_first_copy_stays_whole(spark):
    line = "ten words that stand on one line again and again"
    rows = [(1, "\n".join([line] * 20), "theirs"), (2, "\n".join([line] * 20), "theirs"), (3, None, "theirs")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[1].text == "\n".join([line] * 5) and got[1].removed == "theirs"
    assert (got[2].text, got[2].n_removed_lines, got[3].text) == ("", 20, None)


def test_quality_measures_match_python(spark, rows):
    extra = [(30, "a b c d e a b c d e f " * 2, "a"), (31, "HOME | NEWS | ABOUT | MORE\n" + rows[0][1], "a"), (32, "x$$ y## " * 20, "a")]
    docs = table(spark, rows + extra)
    got = quality.judged(docs)
    for r in got.collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    clean = quality.clean_documents(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()}[31] == rows[0][1]
    assert clean.where("doc_id IN (5, 6, 7, 8, 30, 32)").count() == 0


def test_personal_data_matches_whole_text_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(2)
    texts = ["".join(rng.choice("0123456789..  --+++@@ab:/()é5 4") for _ in range(rng.randrange(60))) for _ in range(5000)]
    for text in [*texts, "", "card 4111 1111-1111 1111.", "a@b.c@d.e", "Ünï@x.org 1.2.3.4.5.6.7.8"]:
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS] == want


def test_anchors_add_addresses_and_accounts(spark):
    # made-up credentials
    text = 'see https://joe:pw1@host.org/x or Password: "abc12345"; passwords are hard'
    docs = table(spark, [(1, text, "a"), (1, text, "a"), (None, None, None)])
    got = personal_data.personal_spans(docs).collect()
    assert len(got) == 3 and not [r for r in got if r.doc_id is None][0].spans
    spans = {s.kind: text[s.start : s.end] for s in got[0].spans}
    assert spans["address"] == "https://joe:pw1@host.org" and spans["account"] == "abc12345"


def test_keys_are_found_by_shape_and_check_digits(spark, tmp_path):
    # made-up keys and account numbers
    text = ("AKIA" + "Q1W2E3R4T5Y6U7I8" + " ghp_" + "a1B2c3" * 6 + " DE89 3704 0044 0532 0130 00 not DE88 3704 0044 0532 0130 00 "
            "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08 " + "1" * 40 + " " + "ab1" * 20)
    found = [(k, text[a:b]) for k, a, b in personal_data.find_spans(text) if k in ("iban", "key")]
    assert found == [("iban", "DE89 3704 0044 0532 0130 00"), ("key", text.split()[0]), ("key", text.split()[1]),
                     ("key", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08")]
    table(spark, [(1, text, "a"), (2, None, "a"), (3, "é a@b.c", "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert (got[1].n_iban, got[1].n_key, got[2].n_spans, got[3].spans) == (1, 3, 0, "email:2:7")
    assert got[3].base_sha256 == hashlib.sha256(b"email:2:7").hexdigest() and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("line,passes", [
    ("An ordinary line of running text, with a link to https://example.com/page.", True), ("https://a.example/x https://b.example/y", False),
    ("The first words of another story...", False), ("word " * 30 + "...", True), ("a\tb\tc\td, e; f: g! h? i.", True),
    ("HOME | NEWS | ABOUT | MORE", False), ("Click here", False), ("?!?!?! ### $$$", False),
])
def test_lines(spark, line, passes):
    assert spark.createDataFrame([(line,)], "line string").select(quality.line_passes(F.col("line"))).first()[0] is passes


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(2000)] + [(None, None, "a"), (3, "", "zero")]
    got = source_mix.mix_sources(table(spark, rows))
    totals = got.groupBy("target", "source_size").agg({"taken": "sum", "size": "sum"}).collect()
    assert abs(sum(r.target for r in totals) - 1.5 * sum(r["sum(size)"] for r in totals)) < 1e-6
    assert all(abs(r["sum(taken)"] - r.target) <= 40 and r.target <= 2 * r.source_size for r in totals)
    assert got.count() == len(rows) and got.where("taken > 2 * size").count() == 0
    assert sorted(got.collect(), key=str) == sorted(source_mix.mix_sources(table(spark, rows[::-1])).collect(), key=str)
    places = [p for r in got.collect() for p in r.positions]
    assert 0 <= min(places) and max(places) <= 1
    used = source_mix.in_training_order(table(spark, rows))
    assert used.columns == table(spark, rows).columns and used.count() == len(places)


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    rest = 1.5 * 2010 - 20
    assert got == pytest.approx({"a": 20, "b": rest / 3, "c": rest * 2 / 3})


@pytest.mark.parametrize("operator", [
    text_join.near_duplicates, line_dedup.without_repeated_lines, quality.judged, personal_data.personal_spans, source_mix.mix_sources,
    text_join.one_of_each_class, quality.clean_documents, source_mix.in_training_order,
])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
    assert TEXT_HASH not in table(spark, []).columns
