"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``uid`` and ``root`` (the smallest uid it is linked to, directly or not) for every
    uid in ``links`` (a, b). Uids are of any type that can be ordered, structs included.

    Rounds of re-linking neighbours to their smallest neighbour shorten every chain until
    each uid points straight at its root; each round is written to the shared folder.
    """
    def directed(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    pairs, before = materialize(directed(links), "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("uid"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low"))
        raised = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "_low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("_low"))
        pairs = materialize(
            directed(raised.join(lowest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b")).union(lowest)), "links"
        )
