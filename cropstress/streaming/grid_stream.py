"""Structured Streaming jobs that keep the canonical grid and the regional metrics
current as grid files arrive, late files and corrections included.

Each micro-batch is applied with ``foreachBatch``:

1. the batch is landed on its own (latest issue per variable, day and cell);
2. the (variable, month) parts it touches are read from the canonical table and
   merged with the batch by the same latest-issue rule, so an older issue arriving
   late never replaces a newer one;
3. the metric tables recompute only the days the batch touched (for
   precipitation also the following days whose windows reach back to them) and
   replace those rows.

Parts are written as new files, and a new list of parts then takes the place of the old
one (``PartTable``), so a stop at any point leaves the old or the new table. Every step is
idempotent, so a micro-batch replayed after a stop (the checkpoint records which batches
committed) gives the same tables: nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropstress import schemas
from cropstress.operators import metrics, observations
from cropstress.operators.metrics import DEFAULT_RULES, StressRules
from cropstress.plans.regional import RegionSet
from cropstress.session import materialize
from cropstress.sources.parts import PartTable
from cropstress.streaming.files import file_stream

LANDED_COLUMNS = ["variable", "date", "lat", "lon", "value", "issued_at", "file_name"]
REGION_DAY = ["location", "sub_location", "date"]


def grid_file_stream(spark: SparkSession, path: str, glob: str | None = None, files_per_batch: int = 1,
                     batch_bytes: int | None = None) -> DataFrame:
    """Raw grid rows from Parquet files arriving under ``path``, with the declared schema.
    The arguments are those of ``file_stream``."""
    return file_stream(spark, schemas.GRID_OBS, path, glob, files_per_batch, batch_bytes)


def _latest(rows: DataFrame) -> DataFrame:
    """Latest issue per variable, day and cell, ties broken as landing breaks them."""
    order = Window.partitionBy("variable", "lat_bin", "lon_bin", "lat", "lon", "date").orderBy(
        F.col("issued_at").desc_nulls_last(), F.col("value").isNotNull().desc(),
        F.col("value").desc_nulls_last(), F.col("file_name").desc_nulls_last(),
    )
    rows = observations.with_cell_bins(rows).repartition(*observations.CELL_CLUSTER)
    return (rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1")
            .drop("_rank", "lat_bin", "lon_bin"))


class CanonicalTable(PartTable):
    """The canonical observation table, in parts by (variable, year, month).

    With ``regions`` or ``variables`` it holds the observations of their cells or of these
    variables only: all that metrics of them read. Other rows leave a batch before its shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, regions: RegionSet | None = None,
                 variables: list[str] | None = None):
        super().__init__(spark, path, schemas.LANDED_OBSERVATION, ["variable", "year", "month"])
        self.regions = regions
        self.variables = variables

    def near(self, grid: DataFrame) -> DataFrame:
        """The raw ``grid`` rows that this table can take, by filters that reach the Parquet scan.

        Put it on the stream itself: what a stream gives to ``foreachBatch`` is read whole.
        """
        rows = observations.restrict_grid(grid, self.variables)
        return rows if self.regions is None else rows.where(self.regions.scan_filter())

    def _landed(self, batch: DataFrame) -> DataFrame:
        cells_of = None if self.regions is None else self.regions.cells_of
        return observations.land_grid(self.near(batch), cells_of=cells_of).select(*LANDED_COLUMNS)

    def read_range(self, first: dt.date, last: dt.date) -> DataFrame:
        """Rows dated in [first, last], reading only the months that hold them."""
        lo, hi = first.year * 12 + first.month, last.year * 12 + last.month
        rows = self.read((F.col("year") * 12 + F.col("month")).between(lo, hi))
        return rows.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))

    def upsert(self, batch: DataFrame) -> list[dict]:
        """Merge raw grid rows into the table; returns the touched (variable, date) pairs."""
        landed = self._landed(batch)
        first = self.is_empty()
        if first:
            # nothing to merge with, so the landed rows are written once, as the table
            self.replace(landed)
            landed = self.read()
        else:
            landed = materialize(landed, "landed_batch")
        # a row per variable and day of the batch
        touched = [r.asDict() for r in landed.select("variable", "date").distinct().collect()]
        if touched and not first:
            parts = {(t["variable"], t["date"].year, t["date"].month) for t in touched}
            parts = [dict(zip(self.keys, part)) for part in sorted(parts)]
            self.replace(_latest(self.read(self.any_of(parts)).unionByName(landed)), parts)
        return touched


def _on_days(days: list[dt.date]) -> Column:
    """Whether a row is of one of ``days``, as one expression: thousands of separate literals take seconds."""
    return F.expr(f"date IN ({', '.join(f"DATE '{day}'" for day in days)})")


class RegionDayTable(PartTable):
    """A table of region-day metric rows, in parts by (year, month); rows of
    recomputed days replace the stored ones."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, ["year", "month"])

    def replace_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        if days:
            parts = [{"year": y, "month": m} for y, m in sorted({(d.year, d.month) for d in days})]
            kept = self.read(self.any_of(parts)).where(~_on_days(days))
            self.replace(kept.unionByName(rows), parts)


TEMPERATURE_SCHEMA = ("location STRING, sub_location STRING, date DATE, tmax_mean DOUBLE, hi33 DOUBLE, "
                      "hi35 DOUBLE, hi40 DOUBLE, tmin_mean DOUBLE, fri0 DOUBLE")
PRECIP_SCHEMA = "location STRING, sub_location STRING, date DATE, prcp_mean DOUBLE, pl40 DOUBLE, pg100 DOUBLE"


def _region_cells(canonical: CanonicalTable, regions: RegionSet, variables, first: dt.date, last: dt.date,
                  rules: StressRules) -> DataFrame:
    rows = canonical.read_range(first, last).where(F.col("variable").isin(list(variables)))
    rows = regions.cells_of(rows.where(regions.scan_filter()))
    if "precip" in variables:
        # only its windows need the rows of a cell together
        rows = rows.repartition(*observations.CELL_CLUSTER)
    return metrics.cell_readings(rows, rules, variables)


def temperature_rows(canonical: CanonicalTable, regions: RegionSet, days: list[dt.date],
                     rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """heat and frost columns for the given days, null where a variable has no cells."""
    cells = _region_cells(canonical, regions, ["tmax", "tmin"], min(days), max(days), rules)
    cells = cells.where(_on_days(days))
    stats = metrics.region_day_stats(cells, regions.masks_for_join(), regions.counts_for_join(), rules)
    heat = metrics.heat_index(stats)
    frost = metrics.frost_risk(stats)
    return heat.join(frost, REGION_DAY, "full").select(
        *REGION_DAY, "tmax_mean", "hi33", "hi35", "hi40", "tmin_mean", "fri0")


def precip_rows(canonical: CanonicalTable, regions: RegionSet, days: list[dt.date],
                rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """Rain, dry-spell and flood shares for the given days, windows reading the
    canonical table back ``rules.lookback_days`` days."""
    first = min(days) - dt.timedelta(days=rules.lookback_days)
    cells = _region_cells(canonical, regions, ["precip"], first, max(days), rules)
    cells = cells.where(_on_days(days))
    stats = metrics.region_day_stats(cells, regions.masks_for_join(), regions.counts_for_join(), rules)
    dry = metrics.dry_spell_risk(stats)
    flood = metrics.flood_risk(stats)
    return dry.join(flood, REGION_DAY, "inner").select(*REGION_DAY, "prcp_mean", "pl40", "pg100")


def apply_grid_batch(canonical: CanonicalTable, regions: RegionSet | None = None,
                     temperature: RegionDayTable | None = None, precip: RegionDayTable | None = None,
                     rules: StressRules = DEFAULT_RULES):
    """The ``foreachBatch`` function: upsert the canonical table, then refresh the
    metric days the batch touched."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        touched = canonical.upsert(batch)
        if regions is None or not touched:
            return
        table = canonical
        if temperature is not None:
            days = sorted({t["date"] for t in touched if t["variable"] in ("tmax", "tmin")})
            if days:
                temperature.replace_days(temperature_rows(table, regions, days, rules), days)
        if precip is not None:
            hit = sorted({t["date"] for t in touched if t["variable"] == "precip"})
            days = sorted({d + dt.timedelta(days=k) for d in hit for k in range(rules.lookback_days + 1)})
            if days:
                precip.replace_days(precip_rows(table, regions, days, rules), days)

    return apply


def run_grid_stream(stream: DataFrame, checkpoint: str, apply) -> None:
    """Process everything available in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
