"""The yearly regional metric job and the per-family views it is built from.

One plan covers every region, crop, variable and day:

    grid ──(time window per variable and the masks' bounding box, pushed to the scan)
         ──(semi-join to the distinct mask cells, broadcast)
         ──land_grid: one shuffle by (variable, cell), latest issue per day
         ──precipitation windows on the same clustering (no new exchange); temperatures
           take a branch of their own without windows
         ──target-year filter after the windows
         ──broadcast join to the masks ── partial + final aggregation per region-day
         ──gap check and unpivot on the small table ── broadcast join to the catalogue
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.functions import curve
from cropstress.functions.geo import DEFAULT_STEP, normalize_longitude
from cropstress.operators import area, catalog, metrics, observations, spatial
from cropstress.operators.metrics import DEFAULT_RULES, StressRules
from cropstress.sources.shapes import scan_shapes
from cropstress.session import materialize
from cropstress.sources.tables import require_columns

DEFAULT_YEAR = 2023
VARIABLES = ("tmax", "tmin", "precip")


@dataclass
class RegionSet:
    """Shape entries, looked-up rings, masks and point counts of the selected regions.
    ``areas`` hold every mask point, and ``step`` is the lattice's."""

    entries: DataFrame
    lookup: DataFrame
    masks: DataFrame
    counts: DataFrame
    areas: list[curve.Area]
    step: float = DEFAULT_STEP
    broadcast_rows: int = spatial.MASK_BROADCAST_ROWS

    @property
    def mask_bound(self) -> int:
        return sum(a.points for a in self.areas)

    def scan_filter(self) -> F.Column:
        """A filter on the raw grid columns that keeps every row whose cell can lie in a
        mask: one box for each area, so regions far apart leave out what lies between.
        Parquet skips row groups outside; the exact semi-join to the mask cells follows."""
        return curve.in_boxes(self.areas, self.step / 1000)

    def masks_for_join(self) -> DataFrame:
        return spatial.sized_broadcast(self.masks, self.mask_bound, self.broadcast_rows)

    def counts_for_join(self) -> DataFrame:
        return spatial.sized_broadcast(self.counts, self.mask_bound, self.broadcast_rows)

    def cells_for_join(self) -> DataFrame:
        return spatial.sized_broadcast(spatial.mask_cells(self.masks), self.mask_bound, self.broadcast_rows)

    def cells_of(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` (lat, lon, ...) whose cell lies in any mask, with its lattice indices."""
        return spatial.on_lattice(rows, self.step).join(self.cells_for_join(), spatial.CELL, "left_semi")


def build_regions(shape_files: DataFrame, crop_regions: DataFrame,
                  countries=catalog.DEFAULT_COUNTRIES, step: float = DEFAULT_STEP) -> RegionSet:
    """Resolve every selected region to its mask, once per job.

    The masks are written to the shared work folder and read back, so every later
    use scans a small table instead of repeating the scanline work. One aggregate over
    them gives the areas that grid scans are limited to, and the exact row count, which
    decides whether masks are broadcast.
    """
    entries = scan_shapes(shape_files)
    lookup = catalog.polygon_lookup(entries, shape_files, crop_regions, countries)
    masks = materialize(spatial.region_masks(lookup, step), "region_masks")
    return RegionSet(entries, lookup, masks, spatial.region_cell_count(masks), curve.areas(masks), step)


def build_weighted_regions(shape_files: DataFrame, crop_regions: DataFrame, countries=catalog.DEFAULT_COUNTRIES,
                           spacing: float = 0.5) -> tuple[RegionSet, DataFrame]:
    """As ``build_regions``, with every grid cell that a region touches and its ``weight`` there
    as the mask, and the regions' whole areas (region, area)."""
    entries = scan_shapes(shape_files)
    lookup = catalog.polygon_lookup(entries, shape_files, crop_regions, countries)
    squares = materialize(area.square_areas(lookup, spacing / 2), "region_squares")
    weights = materialize(area.cell_weights(squares, spacing / 2), "region_weights")
    totals = squares.groupBy(*metrics.REGION).agg(F.sum("area").alias("area"))
    regions = RegionSet(entries, lookup, weights, spatial.region_cell_count(weights), curve.areas(weights), spacing / 2)
    return regions, totals


def check_variables(variables) -> list[str]:
    unknown = [v for v in variables if v not in VARIABLES]
    if unknown:
        raise ValueError(f"unknown variable(s): {', '.join(map(str, unknown))}")
    return list(variables)


def check_types(types) -> list[str]:
    known = [t for t, _, _ in metrics.METRIC_TYPES]
    unknown = [t for t in types if t not in known]
    if unknown:
        raise ValueError(f"unknown metric type(s): {', '.join(map(str, unknown))}")
    return list(types)


def year_window(grid: DataFrame, year: int, variables, rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows a target year needs: the year itself, and for precipitation the
    days its windows reach back into the previous year."""
    first = dt.date(year, 1, 1)
    last = dt.date(year, 12, 31)
    conds = []
    for v in variables:
        start = first - dt.timedelta(days=rules.lookback_days) if v == "precip" else first
        conds.append(
            (F.col("variable") == v)
            & (F.col("time") >= observations.ntz(start))
            & (F.col("time") < observations.ntz(last + dt.timedelta(days=1)))
        )
    return grid.where(reduce(lambda a, b: a | b, conds))


def region_cells(grid: DataFrame, regions: RegionSet, year: int | None, variables=VARIABLES,
                 rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """Landed readings of the cells inside any mask, with precipitation windows.

    With ``year`` the rows are those of that year, windows reaching into the year
    before; without it every date of the grid counts.
    """
    variables = check_variables(variables)
    require_columns(grid, ["variable", "time", "lat", "lon", "value", "issued_at"], "grid_obs")
    g = year_window(grid, year, variables, rules) if year is not None else grid.where(
        F.col("variable").isin(variables))
    landed = observations.land_grid(g.where(regions.scan_filter()), cells_of=regions.cells_of)
    cells = metrics.cell_readings(landed, rules, variables)
    if year is not None:
        cells = cells.where(F.year("date") == year)
    return cells


def on_default_lattice() -> F.Column:
    """Whether a landed row's point is the one that its bins name."""
    return (F.col("lat") == F.col("lat_bin") * DEFAULT_STEP) & (F.col("lon") == F.col("lon_bin") * DEFAULT_STEP)


def landed_region_cells(landed: DataFrame, regions: RegionSet, year: int | None, variables=VARIABLES,
                        rules: StressRules = DEFAULT_RULES) -> DataFrame:
    """As ``region_cells``, starting from an already landed canonical table
    (variable, date, lat, lon, value with wrapped longitudes, one row per key), for
    example the one ``grid_landing`` writes partitioned by variable and year.

    No latest-issue choice is repeated. The windows need the rows clustered by
    cell: a table bucketed by (variable, lat_bin, lon_bin), as
    ``grid_jobs.write_landed_table`` writes it, already is, so no exchange is
    planned; any other layout gets one, and so do regions on a lattice of another step.
    Filters on ``variable`` and ``year`` prune the table's partitions when it is
    partitioned that way, and where it is sorted along the ``curve`` column, only pages
    with cells near the regions are read.
    """
    variables = check_variables(variables)
    rows = landed.where(F.col("variable").isin(variables))
    if year is not None:
        first = dt.date(year, 1, 1) - dt.timedelta(days=rules.lookback_days)
        if "year" in rows.columns:
            rows = rows.where(F.col("year").between(first.year, year))
        rows = rows.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(dt.date(year, 12, 31))))
        rows = rows.where((F.col("variable") == "precip") | (F.year("date") == year))
    near = curve.on_curve(regions.areas) if "curve" in rows.columns else regions.scan_filter()
    rows = rows.where(near)
    if "lat_bin" in rows.columns and regions.step == DEFAULT_STEP:
        # the stored bins are the lattice indices of the points on the lattice
        rows = rows.where(on_default_lattice()).join(regions.cells_for_join(), spatial.CELL, "left_semi")
    else:
        rows = regions.cells_of(rows)
    rows = rows.select("variable", *spatial.CELL, "date", "lat", "lon", "value")
    cells = metrics.cell_readings(rows, rules, variables)
    if year is not None:
        cells = cells.where(F.year("date") == year)
    return cells


def region_stats(grid: DataFrame, regions: RegionSet, year: int | None, variables=VARIABLES,
                 rules: StressRules = DEFAULT_RULES, landed: DataFrame | None = None) -> DataFrame:
    """Per region, variable and day statistics; from the raw ``grid``, or from an
    already ``landed`` canonical table when given."""
    if landed is not None:
        cells = landed_region_cells(landed, regions, year, variables, rules)
    else:
        cells = region_cells(grid, regions, year, variables, rules)
    return metrics.region_day_stats(cells, regions.masks_for_join(), regions.counts_for_join(), rules)


def run_stamp(value=None) -> F.Column:
    """The run stamp as a TIMESTAMP_NTZ literal, whole seconds; now when omitted.

    A literal, so every action of the job sees the same stamp.
    """
    if value is None:
        value = dt.datetime.now().replace(microsecond=0)
    return observations.ntz(value)


@dataclass
class MetricRun:
    """Result of a metric job: the labelled rows, and the catalogue rows left out
    for lack of a usable shape (built on first use)."""

    metrics: DataFrame
    _inputs: tuple

    @property
    def unusable_regions(self) -> DataFrame:
        crop_regions, crop_seasons, shape_files, entries, countries = self._inputs
        return catalog.catalog_validation(
            crop_regions, crop_seasons, shape_files, entries, countries
        ).where(F.col("selected") & (F.col("shape_status") != "ok"))


def write_run(run: MetricRun, path: str) -> DataFrame:
    """Write the metric table to ``path``/metrics and the catalogue rows without a usable
    shape to ``path``/unusable_regions; return the table read back."""
    spark = run.metrics.sparkSession
    run.metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    run.unusable_regions.write.mode("overwrite").parquet(f"{path}/unusable_regions")
    return spark.read.parquet(f"{path}/metrics")


def measures(grid: DataFrame, shape_files: DataFrame, crop_regions: DataFrame,
             crop_seasons: DataFrame, year: int = DEFAULT_YEAR, run_ts=None,
             countries=catalog.DEFAULT_COUNTRIES, variables=VARIABLES, types=None,
             rules: StressRules = DEFAULT_RULES, on_gap: str = "fail",
             regions: RegionSet | None = None, landed: DataFrame | None = None) -> MetricRun:
    """Labelled metric rows of one year for every crop region.

    ``grid`` holds raw grid rows; pass ``landed`` (the canonical table written
    once by the landing job) to skip choosing among issues again.

    ``variables`` picks the grid variables read and ``types`` the metric codes
    emitted; unknown names fail before any work. ``on_gap="fail"`` fails the job
    when a region's series misses a day; ``"fill"`` gives such a day a null mean
    and zero shares; ``"keep"`` leaves the gap.
    """
    variables = check_variables(variables)
    types = check_types(types if types is not None else
                        [t for v in variables for t in metrics.TYPES_BY_VARIABLE[v]])
    if on_gap not in ("fail", "fill", "keep"):
        raise ValueError("on_gap must be 'fail', 'fill' or 'keep'")
    require_columns(crop_regions, catalog.CATALOG_KEY, "crop_regions")
    require_columns(crop_seasons, ["crop", "start_month", "end_month"], "crop_seasons")
    regions = regions or build_regions(shape_files, crop_regions, countries)
    stats = region_stats(grid, regions, year, variables, rules, landed)
    if on_gap == "fail":
        stats = metrics.fail_on_gaps(stats)
    elif on_gap == "fill":
        stats = metrics.fill_gaps(stats)
    long = metrics.stack_metrics(stats, types)
    crops = catalog.crop_region_catalog(crop_regions, crop_seasons, countries)
    labelled = metrics.label_metrics(long, crops, run_stamp(run_ts))
    return MetricRun(labelled, (crop_regions, crop_seasons, shape_files, regions.entries, countries))


def regional_weather_metrics(grid, shape_files, crop_regions, crop_seasons, year: int = DEFAULT_YEAR,
                             run_ts=None, countries=catalog.DEFAULT_COUNTRIES,
                             rules: StressRules = DEFAULT_RULES, on_gap: str = "fail",
                             regions: RegionSet | None = None, landed: DataFrame | None = None) -> MetricRun:
    """The nine daily metrics of one year for every crop region."""
    return measures(grid, shape_files, crop_regions, crop_seasons, year, run_ts, countries,
                    VARIABLES, None, rules, on_gap, regions, landed)


def landed_cells(grid: DataFrame, step: float = DEFAULT_STEP) -> DataFrame:
    """Distinct cells of the grid that lie on the lattice, without landing values."""
    return spatial.on_lattice(grid.select("lat", normalize_longitude("lon").alias("lon")), step).distinct()
