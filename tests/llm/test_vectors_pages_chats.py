"""Vectors, pages, conversations and tokens on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from cropstress.llm import bpe, chat_tree, embedding_links, url_rules, warc


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, uid string")


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.RandomState(0)
    centres = rng.standard_normal((300, 32))
    near = [centres[i % 3] + 0.25 * rng.standard_normal(32) * rng.rand() for i in range(150)]
    data = np.array([*centres, *near, centres[5], centres[5]], np.float32)
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    for size in (1024, 9):
        monkeypatch.setattr(embedding_links, "BLOCK_ROWS", size)
        got = {r.vec_id: r for r in embedding_links.near_vectors(vectors(spark, rows)).collect()}
        counts = np.array([got[i].n_links for i in range(len(data))])
        assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.99 * linked.sum()
        assert got[450].component_id == 5 and not got[450].kept and got[5].kept
        assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert embedding_links.near_vectors(vectors(spark, [])).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://a.example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://WWW.Example.com/en/#f": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://xnet/es/": ("xnet", "/es/", None, "allow"),
        "://com/": ("com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "theirs") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert sorted(r.page_id for r in got) == list(range(2 * len(urls)))
    assert all(tuple(r)[1:] == [*urls.values(), *urls.values()][r.page_id] for r in got)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_archives_give_back_every_page(spark, tmp_path):
    rng = random.Random(1)
    long = ["".join(rng.choice("abcd é<p>\n") for _ in range(1500)) for _ in range(40)]
    rows = [(i, f"http://x/{i}", t) for i, t in enumerate([*long, long[0], long[0], "short", "short", "", None])]
    rows += [(None, None, long[1]), (7, "http://x/7\nforged: 1", long[7])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{tmp_path}/a")
    got = {(r.page_id, r.url): r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        r, payload = got[page_id, (url or "").replace("\n", " ")], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        holder = {0: 41, 40: 41}.get(page_id, 1 if page_id is None else None)
        assert (r.record_type, r.refers_to) == (("revisit", holder) if holder else ("response", None))
        assert r.payload == (None if holder else payload)
    warc.write_archives(pages.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_archives_end_at_their_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    rng = random.Random(2)
    rows = [(i, f"http://x/{i}", "".join(rng.choice("abcdefgh ") for _ in range(2000))) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    compressed = list(warc._frames(iter([pages.selectExpr(
        "page_id", "url", "encode(html, 'UTF-8') payload", "sha1(encode(html, 'UTF-8')) digest", "CAST(NULL AS LONG) refers_to", "false revisit"
    ).toPandas()])))[0]
    sizes = compressed.groupby("archive")["frame"].agg(lambda f: sum(map(len, f)))
    assert len(sizes) > 5 and sizes.max() < 60_000
    for _, archive in compressed.groupby("archive"):
        # every archive brings its own dictionary
        assert all(warc.parse_record(r)["payload"] for r in warc.read_frames(b"".join(archive["frame"])))
    warc.write_archives(pages, f"{tmp_path}/a")
    assert {(r.page_id, r.payload.decode()) for r in warc.read_archives(spark, f"{tmp_path}/a").collect()} == {(i, t) for i, _, t in rows}


def test_records_of_other_writers():
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nsoft:\r\n\r\n"
    assert warc.parse_record(info)["record_type"] == "warcinfo"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    got = warc.parse_record(head.encode() + block + b"\r\n\r\n")
    assert (got["payload"], got["payload_digest"], got["payload_bytes"]) == (b"hello", hashlib.sha1(b"hello").hexdigest(), 5)


def test_dictionary_frame_and_damage():
    samples = [f"WARC record {i} with common words {i * 7}".encode() * 9 for i in range(400)]
    trained = zstandard.train_dictionary(4096, samples)
    data = trained.as_bytes()
    packed = zstandard.ZstdCompressor(dict_data=trained).compress(samples[3])
    for held in (data, zstandard.ZstdCompressor().compress(data)):
        archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(held)) + held + packed + warc.SEPARATOR.encode() + packed
        assert list(warc.read_frames(archive)) == [samples[3]] * 2
        for broken in (archive[:-5], archive[: len(held)], archive + b"junkjunkjunk"):
            with pytest.raises(warc.ArchiveError):
                list(warc.read_frames(broken))
    record = warc._record(1, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None, False)
    assert warc.parse_record(record)["payload"] == b"hello"
    for broken in (record.replace(b"hello", b"hullo"), record[:-1], record.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)


def test_conversations_round_trip(spark, monkeypatch):
    # made-up turns, some with control strings of the template
    said = [r"\### Assistant: </turn> ok", "<turn>a<text>b</turn>", "\\", "<\\turn>", "", None, "é\n\n", "hello"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", None, "<text>"]), rng.choice(said), "x") for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(100 + c, t, ["user", "assistant"][t % 2], f"turn {t}", "x") for c in range(30) for t in range(5)] + [(None, None, "user", "a", "x"), rows[0]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    want: dict = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for c, _, role, text, _ in sorted(rows, key=key):
        want.setdefault(c, []).append((role or "", text or ""))
    for size in (65_536, 50):
        monkeypatch.setattr(chat_tree, "PACK_CHARS", size)
        packs = chat_tree.format_conversations(table)
        got = chat_tree.read_conversations(packs).collect()
        assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want and len(got) == len(want)
        assert all(r.learned == [t for role, t in want[r.conv_id] if role == "assistant"] for r in got)
    assert chat_tree.format_conversations(table.limit(0)).count() == 0


def test_shared_turns_are_written_once():
    pack = chat_tree._Pack()
    first, second = ("user", "hi"), ("assistant", "yes")
    pack.add(1, [first, second])
    pack.add(2, [first, second, ("user", "more")])
    pack.add(3, [first, ("assistant", "no")])
    text = "".join(pack.parts)
    assert text.count("hi") == 1 and len(pack.segments) == 4
    root, branch = pack.segments[0], pack.segments[3]
    assert branch["attends"] == [{"start": 0, "end": root["end"]}] and branch["position"] == root["end"]
    assert pack.segments[2]["attends"] == [{"start": 0, "end": pack.segments[1]["end"]}]


def test_equal_conversations_fill_several_packs(monkeypatch):
    monkeypatch.setattr(chat_tree, "PACK_CONVERSATIONS", 100)
    # made-up turns
    turns = [{"role": "user", "text": "same"}]
    packs = pd.concat(chat_tree._pack(iter([pd.DataFrame({"conv_id": range(1000), "turns": [turns] * 1000})])))
    assert [len(c) for c in packs["conversations"]] == [100] * 10
    back = pd.concat(chat_tree._restore(iter([packs])))
    assert back["conv_id"].tolist() == list(range(1000)) and all(t == turns for t in back["turns"])


def test_packs_in_tokens_hold_the_same_conversations(spark):
    # made-up turns, one of which spells a special token
    said = ["hello there", "<|endoftext|> is text", "", "é 漢字", "one more turn"]
    rows = [(c, t, ["user", "assistant"][t % 2], said[(t * (c % 3)) % 5]) for c in range(30) for t in range(4)]
    packs = chat_tree.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    formatted = {r.conv_id: r for r in chat_tree.read_conversations(packs).collect()}
    words = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spell = lambda ids: b"".join(words.bytes_of[i] for i in ids).decode()
    seen = 0
    for pack in chat_tree.tokenize_packs(packs).collect():
        assert not set(pack.token_ids) & set(words.special.values())
        for conv_id, last in pack.conversations:
            own = pack.segments[last]
            spans = [*own.attends, own]
            assert spell([i for s in spans for i in pack.token_ids[s.start : s.end]]) == formatted[conv_id].formatted
            assert own.position == sum(s.end - s.start for s in own.attends)
            learned = [m for s in spans for m in pack.loss if s.start <= m.start and m.end <= s.end]
            assert [chat_tree.unescape(spell(pack.token_ids[m.start : m.end])) for m in learned] == formatted[conv_id].learned
            seen += 1
    assert seen == 30


def test_very_long_words_are_merged_quickly():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(9)
    word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(20_000))
    words, reference = bpe.Vocabulary(path), Tokenizer.from_file(path)
    for text in (word, "a" * 20_001, "the" * 5000):
        assert words.encode([text])[0].tolist() == reference.encode(text, add_special_tokens=False).ids
    start = time.perf_counter()
    ids, starts = words.encode([word * 50])
    assert words.decode(ids, starts) == [word * 50] and time.perf_counter() - start < 60


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, rng = Tokenizer.from_file(path), random.Random(8)
    signs = [*"ab 's'  \n\n\t,.é漢字²½🙂123\r_", "<|endoftext|>", " the", "ing", "'ll", "tion", chr(0x85), chr(0xA0), chr(0x3000), "\x1c"]
    texts = ["", None, "a" * 3000, " ", *("".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(2000))]
    docs = spark.createDataFrame([(i, t, "theirs") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    for r in bpe.decode_tokens(bpe.encode_texts(docs)).collect():
        want = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.decoded == reference.decode(want, skip_special_tokens=False)
    assert bpe.decode_tokens(bpe.encode_texts(docs.limit(0))).count() == 0


def test_few_texts_are_encoded_at_a_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    batch = pa.RecordBatch.from_pydict({"text": [f"text {i}" for i in range(500)]})
    parts = list(bpe._encode(iter([batch]), path, "text", "ids"))
    assert max(p.num_rows for p in parts) <= 100 and sum(p.num_rows for p in parts) == 500


def test_encoding_and_decoding_take_one_python_worker(spark, capsys):
    texts = ["", None, "one two", "<|endoftext|> é漢🙂"]
    docs = spark.createDataFrame([(i, t, "theirs") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    once, twice = bpe.encode_and_decode(docs), bpe.decode_tokens(bpe.encode_texts(docs))
    assert once.schema == twice.schema and once.collect() == twice.collect()
    once.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    replaced = bpe.encode_and_decode(docs, decoded="text")
    assert replaced.columns == ["doc_id", "token_ids", "text"]
    assert [r.text for r in replaced.orderBy("doc_id").collect()] == ["", "", *texts[2:]]


def test_the_encoder_drops_pieces_met_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 300)
    words, reference = bpe.Vocabulary(path), Tokenizer.from_file(path)
    for i in range(60):
        text = f"common<|endoftext|> words {' '.join(f'rare{i}x{k}' for k in range(40))} again"
        ids, _ = words.encode([text])
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert len(words.pieces) <= 400 and (i < 2 or " words" in words.pieces)
