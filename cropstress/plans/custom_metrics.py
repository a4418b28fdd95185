"""Stress metrics that the user defines: a code, a variable, a number of days and any
condition on a cell's total over these days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropstress.functions.values import reading
from cropstress.operators import catalog, metrics, observations, spatial, timeseries
from cropstress.operators.metrics import REGION
from cropstress.plans import regional


@dataclass(frozen=True)
class StressMetric:
    """The share of a region whose total of ``variable`` over ``days`` days meets
    ``condition``, stored under ``code``."""

    code: str
    variable: str
    days: int
    condition: Callable[[Column], Column]


DEFAULT_METRICS = (
    StressMetric("TN20", "tmin", 1, lambda total: total > 20),
    StressMetric("TX1030", "tmax", 1, lambda total: total.between(10, 30)),
    StressMetric("PG75", "precip", 5, lambda total: total > 75),
)


def _shares(grid: DataFrame, regions: regional.RegionSet, year: int, wanted: Sequence[StressMetric]) -> DataFrame:
    """Long rows (region, variable, date, type, value) of metrics that share a variable."""
    first = dt.date(year, 1, 1) - dt.timedelta(days=max(m.days for m in wanted) - 1)
    rows = grid.where(
        (F.col("variable") == wanted[0].variable)
        & (F.col("time") >= observations.ntz(first)) & (F.col("time") < observations.ntz(dt.date(year + 1, 1, 1)))
    )
    landed = observations.land_grid(rows.where(regions.scan_filter()), cells_of=regions.cells_of)
    read = timeseries.with_day(landed).withColumn("reading", reading("variable", "value"))
    totals = read.select("*", *[
        timeseries.full_window_sum("reading", read, n).alias(f"total_{n}") for n in sorted({m.days for m in wanted})])
    met = [F.count_if(F.col(f"total_{m.days}").isNotNull() & m.condition(F.col(f"total_{m.days}"))).alias(f"k{i}")
           for i, m in enumerate(wanted)]
    days = (
        spatial.cell_region_join(totals.where(F.year("date") == year), regions.masks_for_join())
        .groupBy(*REGION, "variable", "date").agg(*met)
        .join(regions.counts_for_join().select(*REGION, "n_points"), REGION)
    )
    each = F.array(*[F.struct(F.lit(m.code).alias("type"), metrics.share(f"k{i}").alias("value")) for i, m in enumerate(wanted)])
    return metrics.fail_on_gaps(days).select(*REGION, "date", F.explode(each).alias("m")).select(*REGION, "date", "m.*")


def custom_stress_metrics(grid: DataFrame, shape_files: DataFrame, crop_regions: DataFrame,
                          wanted: Sequence[StressMetric] = DEFAULT_METRICS, year: int = regional.DEFAULT_YEAR,
                          run_ts=None, countries=catalog.DEFAULT_COUNTRIES,
                          regions: regional.RegionSet | None = None) -> DataFrame:
    """Labelled rows of the ``wanted`` metrics for one year, in the warehouse's form.

    A window that misses a day does not meet its condition, and a day missing from a
    region's series fails the job. An unknown variable, a repeated code or an empty list is
    rejected before any work.
    """
    regional.check_variables([m.variable for m in wanted])
    if len({m.code for m in wanted}) < len(wanted) or not wanted:
        raise ValueError("metric codes must be given, and differ from each other")
    regions = regions or regional.build_regions(shape_files, crop_regions, countries)
    by_variable = [[m for m in wanted if m.variable == v] for v in regional.VARIABLES]
    long = reduce(DataFrame.unionByName, [_shares(grid, regions, year, ms) for ms in by_variable if ms])
    crops = crop_regions.where(F.col("location").isin(list(countries))).select(*catalog.CATALOG_KEY).distinct()
    return metrics.label_metrics(long, crops, regional.run_stamp(run_ts))
