"""The corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(rng, lines=6):
    return "\n".join(" ".join(f"word{rng.randrange(10**5)}" for _ in range(12)) + "." for _ in range(lines))


def write(spark, folder, rows):
    spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_documents_go_through_all_stages(spark, tmp_path):
    rng = random.Random(3)
    clean = [(i, text(rng), rng.choice(["a", "b", None])) for i in range(40)]
    passage = text(rng)
    near = clean[0][1].replace("word", "word", 1).split(" ")
    near[20] = "changed"
    odd = [
        (100, None, "a"), (101, "", "a"), (102, "too short", None), (103, "buy now " * 200, "b"),
        (104, clean[1][1], "a"), (105, " ".join(near), "b"), (106, passage + "\n" + text(rng), "a"), (107, passage + "\n" + text(rng), "b"),
        (108, text(rng, 2000), "a"), clean[2], (None, text(rng), "b"),
    ]
    write(spark, tmp_path, clean + odd)
    result = corpus_pipeline.run(spark, str(tmp_path))
    got = result.collect()
    kept = {r.doc_id for r in got}
    assert kept >= {106, 107, 108} and not kept & {100, 101, 102, 103, 104, 105}
    # the mix takes one and a half times the words, so most documents come, some twice
    assert len(kept & set(range(40))) >= 30 and max(sum(r.doc_id == i for r in got) for i in kept) == 2
    assert all(r.decoded == r.text and len(r.token_ids) > 10 for r in got)
    assert sum(passage in r.text for r in {r.doc_id: r for r in got}.values()) == 1
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "decoded"]


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
