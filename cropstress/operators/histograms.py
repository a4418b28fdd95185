"""Daily histograms of every region's weather, from which the share above any threshold is read
without another look at the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.operators import spatial
from cropstress.operators.metrics import REGION, share

# Width of a bin, in degrees or millimetres.
WIDTH = 1.0

HISTOGRAM_KEY = [*REGION, "quantity", "date", "upper"]


def region_histograms(cells: DataFrame, masks: DataFrame, width: float = WIDTH) -> DataFrame:
    """How many cells of a region fall into each bin: region, ``quantity``, date, ``upper`` (the
    bin's upper edge, which belongs to it) and ``n``; bins without cells have no row.

    Quantities are the readings of each variable and, for precipitation, its totals over the
    dry-spell and flood windows (``precip_dry``, ``precip_flood``) where these are complete.
    Counts are exact and add up: histograms of separate cells merge by ``merged``.
    """
    reading = F.struct(F.col("variable").alias("quantity"), F.col("reading").alias("value"))
    totals = [F.struct(F.lit(f"precip_{name}").alias("quantity"), F.col(f"sum_{name}").alias("value")) for name in ("dry", "flood")]
    each = F.when(F.col("variable") == "precip", F.array(reading, *totals)).otherwise(F.array(reading))
    values = spatial.cell_region_join(cells, masks).select(*REGION, "date", F.explode(each).alias("q")).select(*REGION, "date", "q.*")
    upper = (F.ceil(F.col("value") / F.lit(width)) * F.lit(width)).cast("double")
    return values.where("value IS NOT NULL").withColumn("upper", upper).groupBy(*HISTOGRAM_KEY).agg(F.count(F.lit(1)).alias("n"))


def merged(histograms: DataFrame) -> DataFrame:
    """One histogram of several over the same regions but different cells."""
    return histograms.groupBy(*HISTOGRAM_KEY).agg(F.sum("n").alias("n"))


def share_above(histograms: DataFrame, counts: DataFrame, quantity: str, threshold: float, width: float = WIDTH) -> DataFrame:
    """Daily share of a region's lattice points whose ``quantity`` is strictly above
    ``threshold``, which has to be the edge of a bin for the share to be exact."""
    if threshold % width:
        raise ValueError(f"threshold {threshold} is not a multiple of the bin width {width}")
    above = F.coalesce(F.sum(F.when(F.col("upper") > threshold, F.col("n"))), F.lit(0)).alias("k")
    days = histograms.where(F.col("quantity") == quantity).groupBy(*REGION, "date").agg(above)
    return days.join(counts.select(*REGION, "n_points"), REGION).select(*REGION, "date", share("k").alias("ratio"))
