"""Consecutive numbering of rows in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted in parallel, each partition's size is
counted (one small row per partition reaches the driver), and every row gets its
partition's offset plus its position inside the partition. The sorted, tagged
rows are written once to the shared work folder first, so both passes see the
same partitioning, also after a lost executor.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.session import materialize

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def number_rows(df: DataFrame, order, start: int = 1, name: str = "seq") -> DataFrame:
    """``df`` with ``name`` numbering its rows from ``start`` in ``order``,
    without gaps. Ties in ``order`` are numbered in an arbitrary but fixed way."""
    spark = df.sparkSession
    tagged = materialize(
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")),
        "numbered",
    )
    sizes = sorted((r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets = [0, *accumulate(n for _, n in sizes)][:-1]
    offset_df = spark.createDataFrame(
        [(p, o) for (p, _), o in zip(sizes, offsets)], "_part INT, _offset BIGINT"
    )
    local = F.col("_mono") - F.col("_part").cast("long") * F.lit(_PARTITION_SHIFT)
    return tagged.join(F.broadcast(offset_df), "_part", "inner").select(
        *df.columns, (F.col("_offset") + local + F.lit(start)).cast("long").alias(name)
    )
