"""Removing passages that documents repeat from one another, line by line.

Method: a suffix array over the documents' sequences of line ids, built by prefix doubling.
Round k ranks the first 2^k lines of every suffix by sorting the distinct pairs of ranks
that round k-1 gave its two halves. Suffixes that share their first n lines form a
longest-common-prefix interval, which two overlapping ranks name exactly. Every interval of
at least MIN_WORDS words with more than one suffix is a repeated run of lines; its first
copy stays and later copies are deleted. A copy that starts inside the first one is part of
it: of one line repeated a hundred times, as many stay as make up a run.

A repeated run is the union of its shortest parts that still have MIN_WORDS words. Such a
part has at most MIN_WORDS lines, so the number of rounds is bounded whatever the texts are.
Everything is joins, windows and aggregations; lines that occur once leave at the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropstress.llm.documents import TEXT_HASH, WORD, let, same_document, text_hash
from cropstress.operators.ordering import number_rows
from cropstress.session import materialize

MIN_WORDS = 50
# Id and text hash in one column: a missing id then joins like any other value.
DOCUMENT = "document"


def _has_word(line: Column) -> Column:
    return F.translate(line, " \t\n\x0b\x0c\r", "") != ""


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: document, ``seq`` (place among these lines), hashes, words."""
    filled = F.filter(F.split("text", "\n"), _has_word)
    hashed = F.transform(
        filled,
        lambda line: F.struct(
            F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), F.regexp_count(line, F.lit(WORD)).alias("words")
        ),
    )
    return docs.select(
        F.struct("doc_id", text_hash().alias(TEXT_HASH)).alias(DOCUMENT), F.posexplode(hashed).alias("seq", "line")
    ).select(DOCUMENT, "seq", "line.*")


def _repeated(rows: DataFrame, by: list[str], rank: str) -> DataFrame:
    """``by`` and the ``rank``, in sorted order, of every combination found more than once."""
    seen = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return number_rows(seen, by, name=rank)


def _long_segments(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines in segments of neighbouring rows that have ``min_words`` words together."""
    in_order = Window.partitionBy(DOCUMENT).orderBy("seq")
    numbered = lines.withColumn("segment", F.col("seq") - F.row_number().over(in_order))
    total = F.sum("words").over(Window.partitionBy(DOCUMENT, "segment"))
    return numbered.withColumn("_total", total).where(F.col("_total") >= min_words).drop("_total")


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs (document, ``start``, ``length``) of neighbouring lines that have ``min_words``
    words, but not without their last line or not without their first."""
    here = Window.partitionBy(DOCUMENT, "segment").orderBy("seq")

    def length(words: Column) -> Column:
        def add(state: Column, n: Column) -> Column:
            more = F.struct((state["sum"] + n).alias("sum"), (state["n"] + 1).alias("n"))
            return F.when(state["sum"] >= min_words, state).otherwise(more)

        zero = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("n"))
        return F.aggregate(words, zero, add, lambda s: F.when(s["sum"] >= min_words, s["n"]))

    after = F.collect_list("words").over(here.rowsBetween(0, min_words - 1))
    before = F.reverse(F.collect_list("words").over(here.rowsBetween(1 - min_words, 0)))
    found = lines.select(DOCUMENT, "seq", length(after).alias("_on"), length(before).alias("_back"))
    runs = F.array(
        F.struct(F.col("seq").alias("start"), F.col("_on").alias("length")),
        F.struct((F.col("seq") - F.col("_back") + 1).alias("start"), F.col("_back").alias("length")),
    )
    return found.select(DOCUMENT, F.explode(runs).alias("run")).select(DOCUMENT, "run.*").where("length IS NOT NULL").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, text hash and ``_removed`` (sorted places among the lines with words) for
    each document that holds later copies of repeated runs."""
    lines = materialize(_lines(docs), "lines")
    known = _repeated(lines, ["a", "b"], "rank0")
    # a document that comes twice as a whole, id included, is one document
    lines = lines.join(known, ["a", "b"]).drop("a", "b").dropDuplicates([DOCUMENT, "seq"])
    lines = materialize(_long_segments(lines, min_words), "ranks")
    levels = [lines.select(DOCUMENT, "seq", F.lit(0).alias("level"), F.col("rank0").alias("rank"))]
    ranked, step = lines.select(DOCUMENT, "seq", F.col("rank0").alias("rank")), 1
    while 2 * step <= min_words:
        # the rank of the lines that follow the first ``step`` ones, if there is one
        ahead = Window.partitionBy(DOCUMENT).orderBy("seq").rangeBetween(step, step)
        pairs = ranked.withColumn("next", F.max("rank").over(ahead)).where("next IS NOT NULL")
        pairs = materialize(pairs, "pairs")
        double = _repeated(pairs, ["rank", "next"], "double")
        ranked = pairs.join(double, ["rank", "next"]).select(DOCUMENT, "seq", F.col("double").alias("rank"))
        ranked, step = materialize(ranked, "ranks"), 2 * step
        levels.append(ranked.select(DOCUMENT, "seq", F.lit(len(levels)).alias("level"), "rank"))
    ranks = levels[0]
    for level in levels[1:]:
        ranks = ranks.unionByName(level)

    # 2^level lines from the start and 2^level lines up to the end cover a run
    level = F.floor(F.log2(F.col("length") + F.lit(0.5))).cast("int")
    runs = _shortest_runs(lines, min_words).withColumn("level", level)
    runs = runs.withColumn("seq", F.col("start")).join(ranks.withColumnRenamed("rank", "head"), [DOCUMENT, "seq", "level"])
    tail = F.col("start") + F.col("length") - F.pow(F.lit(2), F.col("level")).cast("int")
    runs = runs.withColumn("seq", tail).join(ranks.withColumnRenamed("rank", "tail"), [DOCUMENT, "seq", "level"])
    runs = runs.select("head", "tail", "length", F.struct(DOCUMENT, "start").alias("at"))
    interval = ["head", "tail", "length"]
    first = runs.groupBy(*interval).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    within = (F.col(f"at.{DOCUMENT}") == F.col(f"first.{DOCUMENT}")) & (F.col("at.start") < F.col("first.start") + F.col("length"))
    later = runs.join(first, interval).where((F.col("at") > F.col("first")) & ~within)
    places = F.explode(F.sequence(F.col("at.start"), F.col("at.start") + F.col("length") - 1))
    removed = later.select(f"at.{DOCUMENT}", places.alias("seq"))
    lists = removed.groupBy(DOCUMENT).agg(F.array_sort(F.collect_set("seq")).alias("_removed"))
    return lists.select(f"{DOCUMENT}.*", "_removed")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that lie in a later copy of a repeated run of lines with at
    least ``min_words`` words, and with the number of lines removed in the last column
    ``n_removed_lines`` (which replaces a column of that name).

    Lines are equal if they agree in every character; lines without words are skipped when
    runs are compared and are never removed. The first copy is the one with the smallest id,
    then text hash, then place; a missing id comes first. A run may also repeat inside one
    document, where copies that start inside the first stay with it. Rows that share id and text are one document and get the same result. Null and
    empty texts stay as they are.
    """
    removed = repeated_lines(docs, min_words)
    keyed = docs.withColumn(TEXT_HASH, text_hash())

    def rest(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        filled = F.filter(places, lambda i: _has_word(F.get(lines, i)))
        gone = let(filled, lambda f: F.transform("_removed", lambda i: F.get(f, i)))
        return F.array_join(F.transform(F.array_except(places, gone), lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest))
    kept = [c for c in docs.columns if c != "n_removed_lines"]
    return keyed.join(removed, same_document(keyed, removed), "left").select(
        *(text.alias(c) if c == "text" else keyed[c] for c in kept),
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed_lines"),
    )
