"""Cutting a corpus into shards that all hold the same mixture of sources.

Method, proportional stratified interleaving: rows are shuffled within their source by a
seeded hash, and a row's fractional rank is its place there divided by the source's size.
Sorting all rows by fractional rank spreads every source evenly over the whole order, so
equal cuts of it are shards of equal row counts, each with its share of every source.

Both orders are numbered by range partitions (``number_rows``): a source that holds a third
of all rows is sorted by as many tasks as any other third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.operators.ordering import number_rows
from cropstress.session import materialize

SHARDS, SEED = 8, 0


def with_digests(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text and one more) and ``text_crc32``. A
    null text counts as empty; columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(F.encode(text, "UTF-8"))})


def interleaved(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` (doc_id, source, size, text_crc32 and any others) with their ``shard``, from
    0, and their ``slot`` in it, from 0 without gaps.

    Row counts of shards differ by one at most, also if there are fewer rows than shards. A
    null source is a source of its own. Every source starts at a random fraction, so that
    sources of one row each spread over the shards too. Repeated rows are rows of their own;
    rows equal in the four named columns may swap places. Columns named shard or slot are
    replaced.
    """
    rows = rows.drop("shard", "slot").select(F.struct("*").alias("_row"), "doc_id", "source", "size", "text_crc32")
    ties = ["doc_id", "text_crc32", "size"]
    lined = number_rows(rows.withColumn("_draw", F.xxhash64(*ties, F.lit(seed))), ["source", "_draw", *ties], 0, "_place")
    sources = lined.groupBy("source").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    sources = materialize(sources.withColumnRenamed("source", "_source"), "sources")
    start = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    ranked = lined.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_fraction", (F.col("_place") - F.col("_first") + start) / F.col("_rows")
    )
    ordered = number_rows(ranked.select("_row", "_fraction", "_place"), ["_fraction", "_place"], 0, "_at")
    total = sources.agg(F.sum("_rows")).first()[0] or 1
    shard = F.expr(f"_at * {shards} div {total}").cast("int")
    slot = F.col("_at") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select("_row.*", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write whole documents to the new folder ``path``, one subfolder per shard, whose files
    follow each other in slot order."""
    placed = interleaved(with_digests(docs), shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
