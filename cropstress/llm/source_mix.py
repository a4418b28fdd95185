"""Mixing sources to target weights along a curriculum.

Method: every source has a weight schedule over training time. Its integral is the
source's cumulative demand for words. Documents are lined up within their source in a fixed
random order, and inverting the demand at a document's place in the line gives the moment
at which training reaches it. Sorting by that position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropstress.llm.documents import TEXT_HASH, WORD, same_document, text_hash
from cropstress.session import materialize

# Weights of the sources in code-point order, repeating, and what the rate of each is at
# the start and end of training relative to its mean: first sources fade out, last fade in.
WEIGHTS = (3, 1, 2)
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))

# Words to mix relative to all words there are, and how often a source is used at most.
SHARE, REPEATS = 1.5, 2

# Documents lined up in one task.
ROWS_PER_BUCKET = 5_000


def _repeating(values: tuple, rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``rank`` in code-point order (null
    last) and its ``target``: by weight, but at most REPEATS times its size, what is above
    going to the others by weight.

    One level of words per unit of weight holds for all sources below their limit; sources
    with the lowest limits per weight are the ones at it. The table has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", _repeating(WEIGHTS, F.col("rank")).cast("double"))
    limit = REPEATS * F.col("source_size")
    by_limit = everything.orderBy(limit / F.col("weight"), "rank")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levelled = ranked.withColumn("_level", left / F.sum("weight").over(onward))
    # counting more sources as limited than are makes the level too low
    level = F.max(F.when(F.col("_level") <= limit / F.col("weight"), F.col("_level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit.cast("double")))
    return levelled.select("source", "source_size", "rank", target.alias("target"))


def training_position(share: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a source whose rate runs evenly from ``start`` to ``end`` times its mean
    has met ``share`` of its demand: start*t + (end-start)*t*t/2 = share."""
    return 2 * share / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * share, F.lit(0.0))))


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, text hash, ``size`` in
    words, ``source_size``, ``target`` of the source, ``taken`` (words the mix takes) and
    ``positions`` (when the document is used, once or twice).

    The order within a source follows a hash of id and text, so reruns agree; rows that
    share both are lined up next to each other. A null, empty or blank text has size 0 and
    is never taken. A null source is a source of its own, the last. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(
        docs.select("doc_id", "source", text_hash().alias(TEXT_HASH), size.alias("size")), "sizes"
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sources.select("source", "source_size")).withColumnRenamed("source", "_source")
    sources = sources.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    sources = materialize(sources, "sources")

    known = _ranked(sized, materialize(targets.select("_source", "rank"), "ranks"))
    draw = F.pmod(F.xxhash64("doc_id", TEXT_HASH, F.lit("order")), F.lit(1 << 52))
    lined = known.join(sources, "rank").withColumn("_draw", draw)
    buckets = F.ceil(F.col("_rows") / ROWS_PER_BUCKET)
    lined = lined.withColumn("_bucket", F.floor(F.col("_draw") * buckets / F.lit(float(1 << 52))))
    sums = lined.groupBy("rank", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("rank").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("rank", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("rank", "_bucket").orderBy("_draw", "doc_id", TEXT_HASH).rowsBetween(Window.unboundedPreceding, -1)
    placed = lined.join(offsets, ["rank", "_bucket"]).withColumn(
        "_middle", F.col("_offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    )
    start, end = (_repeating(tuple(s[i] for s in SCHEDULES), F.col("rank")) for i in (0, 1))
    uses = F.transform(F.sequence(F.lit(0), F.lit(REPEATS - 1)), lambda k: F.col("_middle") + k * F.col("source_size"))
    uses = F.when(F.col("size") > 0, F.filter(uses, lambda at: at <= F.col("target"))).otherwise(F.array().cast("array<double>"))
    return placed.withColumn("_uses", uses).select(
        "doc_id",
        TEXT_HASH,
        "size",
        "source_size",
        "target",
        (F.size("_uses") * F.col("size")).cast("long").alias("taken"),
        F.transform("_uses", lambda at: training_position(at / F.col("target"), start, end)).alias("positions"),
    )


def _ranked(sized: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace the source, which may be null, by its rank."""
    return sized.join(ranks, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")


def in_training_order(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix uses them: documents it takes, those taken twice as two rows,
    sorted by training position. Columns stay as they were; a row repeated in full is used
    like its copy."""
    uses = mix_sources(docs).groupBy("doc_id", TEXT_HASH).agg(F.min("positions").alias("positions"))
    uses = uses.select("doc_id", TEXT_HASH, F.explode("positions").alias("_position"))
    keyed = docs.withColumn(TEXT_HASH, text_hash())
    taken = keyed.join(uses, same_document(keyed, uses))
    return taken.orderBy("_position").select(*(keyed[c] for c in docs.columns))
