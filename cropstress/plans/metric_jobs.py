"""Metric queries over a folder of input tables, one function per query.

Each function takes a session and the folder holding ``grid_obs``, ``shape_files``,
``crop_regions``, ``crop_seasons`` (Parquet) and returns the query's DataFrame,
using the jobs' defaults: target year 2023, countries XA and XB, run stamp
2024-02-01 06:00:00. The ``*_SQL`` constants state the same results in plain SQL
over views named like the tables, for tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.operators import catalog, histograms, metrics, observations, spatial, timeseries
from cropstress.plans import regional
from cropstress.plans import sql_fragments as q
from cropstress.session import scratch_path
from cropstress.sources import tables

YEAR = regional.DEFAULT_YEAR
RUN_TS = "2024-02-01 06:00:00"
COUNTRIES = catalog.DEFAULT_COUNTRIES


def load_regions(spark: SparkSession, root: str) -> regional.RegionSet:
    return regional.build_regions(tables.read_shapes(spark, root), tables.read_crop_regions(spark, root),
                                  COUNTRIES)


def _stats(spark: SparkSession, root: str, variables, year=YEAR) -> DataFrame:
    return regional.region_stats(tables.read_grid(spark, root), load_regions(spark, root), year, variables)


def metric_run(spark: SparkSession, root: str, variables=regional.VARIABLES) -> regional.MetricRun:
    """The target year's run over the tables below ``root``, not yet written."""
    return regional.measures(
        tables.read_grid(spark, root), tables.read_shapes(spark, root), tables.read_crop_regions(spark, root),
        tables.read_crop_seasons(spark, root), YEAR, RUN_TS, COUNTRIES, variables,
    )


def regional_weather_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Nine daily crop-weather metrics per crop region for the target year, written as a
    table next to the report of catalogue rows without a usable shape."""
    return regional.write_run(metric_run(spark, root), scratch_path(spark, "metric_runs", uuid.uuid4().hex))


REGIONAL_WEATHER_METRICS_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.STATS, q.STACKED, q.CATALOG
) + """
SELECT TIMESTAMP '2024-02-01 06:00:00' AS ts, s.date, s.type, s.location, s.sub_location,
       c.sub_sub_location, c.crop, s.value
FROM stacked s JOIN catalog c ON c.location = s.location AND c.sub_location = s.sub_location
"""


def tmax_measures(spark: SparkSession, root: str) -> DataFrame:
    """TMAX, HI33, HI35, HI40 rows of the metric table, from the tmax grid alone."""
    return metric_run(spark, root, ["tmax"]).metrics


def tmin_measures(spark: SparkSession, root: str) -> DataFrame:
    """TMIN and FRI0 rows of the metric table, from the tmin grid alone."""
    return metric_run(spark, root, ["tmin"]).metrics


def precip_measures(spark: SparkSession, root: str) -> DataFrame:
    """PRCP, PL40 and PG100 rows of the metric table, from the precip grid alone."""
    return metric_run(spark, root, ["precip"]).metrics


TMAX_MEASURES_SQL = f"SELECT * FROM ({REGIONAL_WEATHER_METRICS_SQL}) WHERE type IN ('TMAX', 'HI33', 'HI35', 'HI40')"
TMIN_MEASURES_SQL = f"SELECT * FROM ({REGIONAL_WEATHER_METRICS_SQL}) WHERE type IN ('TMIN', 'FRI0')"
PRECIP_MEASURES_SQL = f"SELECT * FROM ({REGIONAL_WEATHER_METRICS_SQL}) WHERE type IN ('PRCP', 'PL40', 'PG100')"


def heat_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean tmax and the shares of each region above 33, 35 and 40 degrees."""
    return metrics.heat_index(_stats(spark, root, ["tmax"]))


HEAT_INDEX_SQL = q.METRIC_BASE + """
SELECT location, sub_location, date, mean_value AS tmax_mean,
       k_hi33 / n_points AS hi33, k_hi35 / n_points AS hi35, k_hi40 / n_points AS hi40
FROM stats WHERE variable = 'tmax'
"""


def frost_risk(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean tmin and the share of each region below freezing."""
    return metrics.frost_risk(_stats(spark, root, ["tmin"]))


FROST_RISK_SQL = q.METRIC_BASE + """
SELECT location, sub_location, date, mean_value AS tmin_mean, k_fri0 / n_points AS fri0
FROM stats WHERE variable = 'tmin'
"""


def dry_spell_risk(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean rain and the share of each region with under 40 mm in 40 days."""
    return metrics.dry_spell_risk(_stats(spark, root, ["precip"]))


DRY_SPELL_RISK_SQL = q.METRIC_BASE + """
SELECT location, sub_location, date, mean_value AS prcp_mean, k_pl40 / n_points AS pl40
FROM stats WHERE variable = 'precip'
"""


def flood_risk(spark: SparkSession, root: str) -> DataFrame:
    """Share of each region with more than 100 mm in 10 days."""
    return metrics.flood_risk(_stats(spark, root, ["precip"]))


FLOOD_RISK_SQL = q.METRIC_BASE + """
SELECT location, sub_location, date, k_pg100 / n_points AS pg100
FROM stats WHERE variable = 'precip'
"""


def stress_share_observed(spark: SparkSession, root: str) -> DataFrame:
    """Stress shares divided by the cells observed that day."""
    return metrics.stress_share_observed(_stats(spark, root, regional.VARIABLES))


STRESS_SHARE_OBSERVED_SQL = q.METRIC_BASE + """
SELECT location, sub_location, date,
       max(CASE WHEN variable = 'tmax' THEN k_hi33 / n_cells END) AS hi33,
       max(CASE WHEN variable = 'tmax' THEN k_hi35 / n_cells END) AS hi35,
       max(CASE WHEN variable = 'tmax' THEN k_hi40 / n_cells END) AS hi40,
       max(CASE WHEN variable = 'tmin' THEN k_fri0 / n_cells END) AS fri0,
       max(CASE WHEN variable = 'precip' THEN k_pl40 / n_cells END) AS pl40,
       max(CASE WHEN variable = 'precip' THEN k_pg100 / n_cells END) AS pg100
FROM stats GROUP BY location, sub_location, date
"""


def daily_mean_skip_missing(spark: SparkSession, root: str) -> DataFrame:
    """Regional daily means over observed values only."""
    return metrics.daily_mean_skip_missing(_stats(spark, root, regional.VARIABLES))


DAILY_MEAN_SKIP_MISSING_SQL = q.METRIC_BASE + """
SELECT location, sub_location, variable, date, mean_present AS mean_value, n_values
FROM stats
"""


def stack_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The four metric families of the year as long typed rows."""
    return metrics.stack_metrics(_stats(spark, root, regional.VARIABLES))


STACK_METRICS_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.STATS, q.STACKED
) + "SELECT location, sub_location, date, type, value FROM stacked"


def region_daily_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per region and day with the nine metrics as columns."""
    return metrics.region_daily_wide(metrics.stack_metrics(_stats(spark, root, regional.VARIABLES)))


REGION_DAILY_WIDE_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.STATS, q.STACKED
) + """
SELECT location, sub_location, date,
       max(value) FILTER (WHERE type = 'TMAX') AS tmax, max(value) FILTER (WHERE type = 'HI33') AS hi33,
       max(value) FILTER (WHERE type = 'HI35') AS hi35, max(value) FILTER (WHERE type = 'HI40') AS hi40,
       max(value) FILTER (WHERE type = 'TMIN') AS tmin, max(value) FILTER (WHERE type = 'FRI0') AS fri0,
       max(value) FILTER (WHERE type = 'PRCP') AS prcp, max(value) FILTER (WHERE type = 'PL40') AS pl40,
       max(value) FILTER (WHERE type = 'PG100') AS pg100
FROM stacked GROUP BY location, sub_location, date
"""


def label_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stacked metric rows labelled with every matching catalogue row and the run stamp."""
    long = metrics.stack_metrics(_stats(spark, root, regional.VARIABLES))
    crops = tables.read_crop_regions(spark, root).where(F.col("location").isin(list(COUNTRIES)))
    return metrics.label_metrics(long, crops, regional.run_stamp(RUN_TS))


LABEL_METRICS_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.STATS, q.STACKED
) + """
SELECT TIMESTAMP '2024-02-01 06:00:00' AS ts, s.date, s.type, s.location, s.sub_location,
       c.sub_sub_location, c.crop, s.value
FROM stacked s JOIN crop_regions c ON c.location = s.location AND c.sub_location = s.sub_location
WHERE c.location IN ('XA', 'XB')
"""


def _all_date_cells(spark: SparkSession, root: str, regions: regional.RegionSet, variables=regional.VARIABLES):
    return regional.region_cells(tables.read_grid(spark, root), regions, None, variables)


def zonal_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each variable over each region's cells, every date of the grid."""
    regions = load_regions(spark, root)
    stats = metrics.region_day_stats(_all_date_cells(spark, root, regions), regions.masks_for_join(),
                                     regions.counts_for_join())
    return metrics.zonal_daily_mean(stats)


ZONAL_DAILY_MEAN_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS) + """
SELECT m.location, m.sub_location, r.variable, r.date, avg(r.reading) AS mean_value, count(*) AS n_cells
FROM readings r JOIN masks m ON m.lat = r.lat AND m.lon = r.lon
GROUP BY m.location, m.sub_location, r.variable, r.date
"""


def exceedance_ratio(spark: SparkSession, root: str, variable: str = "tmax",
                     threshold: float = 30.0) -> DataFrame:
    """Daily share of each region's lattice points with ``variable`` above ``threshold``."""
    regions = load_regions(spark, root)
    cells = _all_date_cells(spark, root, regions, [variable])
    return metrics.exceedance_ratio(cells, regions.masks_for_join(), regions.counts_for_join(),
                                    variable, threshold)


EXCEEDANCE_RATIO_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS) + """
SELECT m.location, m.sub_location, r.date,
       count(*) FILTER (WHERE r.reading > 30) / any_value(c.n_points) AS ratio
FROM readings r JOIN masks m ON m.lat = r.lat AND m.lon = r.lon
JOIN counts c ON c.location = m.location AND c.sub_location = m.sub_location
WHERE r.variable = 'tmax'
GROUP BY m.location, m.sub_location, r.date
"""


def region_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Daily histograms of every region's temperatures, rain and rain totals, all dates."""
    regions = load_regions(spark, root)
    return histograms.region_histograms(_all_date_cells(spark, root, regions), regions.masks_for_join())


REGION_HISTOGRAMS_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS) + """,
quantities AS (
  SELECT lat, lon, date, variable AS quantity, reading AS value FROM windowed
  UNION ALL SELECT lat, lon, date, 'precip_dry', sum_40 FROM windowed WHERE sum_40 IS NOT NULL
  UNION ALL SELECT lat, lon, date, 'precip_flood', sum_10 FROM windowed WHERE sum_10 IS NOT NULL
)
SELECT m.location, m.sub_location, v.quantity, v.date, ceil(v.value) AS upper, count(*) AS n
FROM quantities v JOIN masks m ON m.lat = v.lat AND m.lon = v.lon
GROUP BY ALL
"""


def cell_region_join(spark: SparkSession, root: str) -> DataFrame:
    """Every landed observation paired with each region whose mask holds its cell."""
    regions = load_regions(spark, root)
    grid = tables.read_grid(spark, root).where(regions.scan_filter())
    landed = observations.land_grid(grid, cells_of=regions.cells_of)
    return spatial.cell_region_join(landed, regions.masks_for_join()).select(
        "location", "sub_location", "variable", "date", "lat", "lon", "value"
    )


CELL_REGION_JOIN_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED) + """
SELECT m.location, m.sub_location, l.variable, l.date, l.lat, l.lon, l.value
FROM landed l JOIN masks m ON m.lat = l.lat AND m.lon = l.lon
"""


def date_spine_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each region's full daily calendar per variable with matched row counts."""
    joined = cell_region_join(spark, root)
    return timeseries.date_spine_fill(joined)


DATE_SPINE_FILL_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED) + """,
joined AS (
  SELECT m.location, m.sub_location, l.variable, l.date
  FROM landed l JOIN masks m ON m.lat = l.lat AND m.lon = l.lon
),
spans AS (
  SELECT location, sub_location, variable, min(date) AS d0, max(date) AS d1 FROM joined GROUP BY ALL
),
days AS (
  SELECT location, sub_location, variable, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans
)
SELECT d.location, d.sub_location, d.variable, d.date, count(j.date) AS n_rows
FROM days d LEFT JOIN joined j USING (location, sub_location, variable, date)
GROUP BY d.location, d.sub_location, d.variable, d.date
"""


def cell_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per region: lattice points, grid cells matching them, and their ratio."""
    regions = load_regions(spark, root)
    cells = regional.landed_cells(tables.read_grid(spark, root))
    return metrics.cell_coverage(cells, regions.masks_for_join(), regions.counts)


CELL_COVERAGE_SQL = q.with_ctes(q.ENTRIES, q.LOOKUP, q.MASKS) + """,
cells AS (SELECT DISTINCT lat, ((lon + 180) % 360 + 360) % 360 - 180 AS lon FROM grid_obs),
matched AS (
  SELECT m.location, m.sub_location, count(*) AS matched_cells
  FROM masks m JOIN cells c ON c.lat = m.lat AND c.lon = m.lon GROUP BY ALL
)
SELECT c.location, c.sub_location, c.n_points, coalesce(m.matched_cells, 0) AS matched_cells,
       coalesce(m.matched_cells, 0) / c.n_points AS max_share
FROM counts c LEFT JOIN matched m USING (location, sub_location)
"""


def season_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """How each crop region fared inside its crop's growing season in the target
    year: per metric code, in-season days, mean and peak value, days above zero."""
    labelled = metric_run(spark, root).metrics
    return metrics.season_metric_summary(labelled, tables.read_crop_seasons(spark, root))


SEASON_METRIC_SUMMARY_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.STATS, q.STACKED, q.CATALOG, q.METRIC_ROWS
) + """
SELECT r.location, r.sub_location, r.sub_sub_location, r.crop, r.type,
       count(*) AS days, avg(r.value) AS mean_value, max(r.value) AS max_value,
       count(*) FILTER (WHERE r.value > 0) AS positive_days
FROM metric_rows r JOIN crop_seasons s ON s.crop = r.crop
WHERE CASE WHEN s.start_month <= s.end_month THEN month(r.date) BETWEEN s.start_month AND s.end_month
           ELSE month(r.date) >= s.start_month OR month(r.date) <= s.end_month END
GROUP BY r.location, r.sub_location, r.sub_sub_location, r.crop, r.type
"""
