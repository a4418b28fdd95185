"""Grid queries over a folder of input tables, one function per query.

Each function takes a session and the folder holding ``grid_obs.parquet`` and
returns the query's DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over a view named ``grid_obs``, for tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.functions.curve import curve_number
from cropstress.operators import metrics, observations, quality, timeseries
from cropstress.operators.metrics import DEFAULT_RULES
from cropstress.plans import sql_fragments as q
from cropstress.plans.regional import DEFAULT_YEAR
from cropstress.session import scratch_path
from cropstress.sources import tables

# Raw grid rows (about 200 MB in memory) behind one bucket of the landed table.
ROWS_PER_BUCKET = 2_000_000

# Raw grid rows behind one task of the revision report, which groups them in memory.
ROWS_PER_REVISION_TASK = 500_000

LANDED_COLUMNS = ["variable", "date", "lat", "lon", "value", "issued_at", "file_name"]


def write_landed(landed: DataFrame, path: str) -> None:
    """Write the canonical observation table, partitioned by variable and year.

    Overwrites the partitions it writes, so a rerun or a restart after a failure
    leaves the same table.
    """
    (landed.select(*LANDED_COLUMNS, F.year("date").alias("year"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("variable", "year").parquet(path))


def bucket_count(grid: DataFrame, rows: int = ROWS_PER_BUCKET) -> int:
    """Buckets for the landed table of ``grid``: one per ``rows`` raw rows, and at
    least one per core, so that the tasks of later jobs grow with the data."""
    return max(grid.sparkSession.sparkContext.defaultParallelism, -(-grid.count() // rows))


def write_landed_table(landed: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Write the canonical observation table as a catalog table partitioned by
    year and bucketed by (variable, lat_bin, lon_bin), the cell clustering of the
    metric jobs, and return it.

    Reading it, the per-cell windows find their rows already co-located and sorted
    by cell, so a metric run over a landed table shuffles no grid rows at all. Within a
    bucket the cells follow a space-filling curve, so a run reads only the pages of its
    regions. Land the
    grid in as many ``partitions`` as ``buckets``: each task then writes one file a year.
    Overwrites the table, so a rerun leaves the same content.
    """
    (observations.with_cell_bins(landed)
     .select(*LANDED_COLUMNS, "lat_bin", "lon_bin", curve_number().alias("curve"), F.year("date").alias("year"))
     .write.mode("overwrite").partitionBy("year")
     .bucketBy(buckets, *observations.CELL_CLUSTER).sortBy("curve", "lat", "lon", "date")
     .option("path", path).saveAsTable(name))
    return landed.sparkSession.table(name)


def grid_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the grid as one canonical observation per variable, day and cell and
    return the written table (bucketed by cell for the metric jobs)."""
    token = uuid.uuid4().hex[:12]
    name = f"landed_{token}.canonical_observations"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS landed_{token} LOCATION '{scratch_path(spark, 'landed', token)}'")
    grid = tables.read_grid(spark, root)
    buckets = bucket_count(grid)
    table = write_landed_table(observations.land_grid(grid, partitions=buckets), name,
                               scratch_path(spark, "landed", token, "canonical_observations"), buckets)
    return table.select(*LANDED_COLUMNS)


GRID_LANDING_SQL = q.with_ctes(q.LANDED) + "SELECT * FROM landed"


def canonical_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw grid rows renamed and parsed, no revision chosen."""
    grid = tables.read_grid(spark, root, required=["variable", "time", "lat", "lon", "value"])
    return observations.canonical_observations(grid)


CANONICAL_OBSERVATIONS_SQL = """
SELECT variable, CAST(time AS DATE) AS date, lat, lon, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM grid_obs
"""


def normalize_longitude(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored longitudes and their value in [-180, 180)."""
    return observations.longitude_table(tables.read_grid(spark, root))


NORMALIZE_LONGITUDE_SQL = """
SELECT DISTINCT lon, ((lon + 180) % 360 + 360) % 360 - 180 AS lon_norm FROM grid_obs WHERE lon IS NOT NULL
"""


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return observations.land_grid(tables.read_grid(spark, root))


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed observation with missing values read as 0."""
    return observations.fill_missing(_landed(spark, root))


FILL_MISSING_SQL = q.with_ctes(q.LANDED) + """
SELECT variable, date, lat, lon, coalesce(value, 0) AS value FROM landed
"""


def clamp_precip(spark: SparkSession, root: str) -> DataFrame:
    """Landed precipitation with missing read as 0 and negatives raised to 0."""
    return observations.clamp_precip(_landed(spark, root))


CLAMP_PRECIP_SQL = q.with_ctes(q.LANDED) + """
SELECT date, lat, lon, greatest(coalesce(value, 0), 0) AS value FROM landed WHERE variable = 'precip'
"""


def _precip(spark: SparkSession, root: str) -> DataFrame:
    grid = tables.read_grid(spark, root).where(F.col("variable") == "precip")
    return timeseries.precip_cells(observations.land_grid(grid))


def rolling_sum_days(spark: SparkSession, root: str, days: int = 40, min_rows: int = 40) -> DataFrame:
    """Per cell, precipitation over the trailing ``days`` calendar days."""
    return timeseries.rolling_sum_days(_precip(spark, root), days, min_rows).select(
        "date", "lat", "lon", "value", "roll_sum")


ROLLING_SUM_DAYS_SQL = q.with_ctes(q.LANDED, q.READINGS) + """
SELECT date, lat, lon, reading AS value,
       CASE WHEN count(*) OVER w >= 40 THEN sum(reading) OVER w END AS roll_sum
FROM readings WHERE variable = 'precip'
WINDOW w AS (PARTITION BY lat, lon ORDER BY date RANGE BETWEEN INTERVAL 39 DAYS PRECEDING AND CURRENT ROW)
"""


def rolling_sum_rows(spark: SparkSession, root: str, rows: int = 40, min_rows: int = 40) -> DataFrame:
    """Per cell, precipitation over its last ``rows`` observations."""
    return timeseries.rolling_sum_rows(_precip(spark, root), rows, min_rows).select(
        "date", "lat", "lon", "value", "roll_sum")


ROLLING_SUM_ROWS_SQL = q.with_ctes(q.LANDED, q.READINGS) + """
SELECT date, lat, lon, reading AS value,
       CASE WHEN count(*) OVER w >= 40 THEN sum(reading) OVER w END AS roll_sum
FROM readings WHERE variable = 'precip'
WINDOW w AS (PARTITION BY lat, lon ORDER BY date ROWS BETWEEN 39 PRECEDING AND CURRENT ROW)
"""


def rolling_precip_features(spark: SparkSession, root: str) -> DataFrame:
    """40-, 10- and 5-day precipitation totals for every cell-day."""
    return timeseries.rolling_precip_features(_precip(spark, root)).select(
        "date", "lat", "lon", "value", "sum_40", "sum_10", "sum_5")


ROLLING_PRECIP_FEATURES_SQL = q.with_ctes(q.LANDED, q.READINGS) + """
SELECT date, lat, lon, reading AS value,
       CASE WHEN count(*) OVER w40 = 40 THEN sum(reading) OVER w40 END AS sum_40,
       CASE WHEN count(*) OVER w10 = 10 THEN sum(reading) OVER w10 END AS sum_10,
       CASE WHEN count(*) OVER w5 = 5 THEN sum(reading) OVER w5 END AS sum_5
FROM readings WHERE variable = 'precip'
WINDOW w40 AS (PARTITION BY lat, lon ORDER BY date RANGE BETWEEN INTERVAL 39 DAYS PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY lat, lon ORDER BY date RANGE BETWEEN INTERVAL 9 DAYS PRECEDING AND CURRENT ROW),
       w5 AS (PARTITION BY lat, lon ORDER BY date RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW)
"""


def target_year_filter(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Observations of the target year; precipitation windows still see the year
    before. Every variable of the grid is kept."""
    first = dt.date(year, 1, 1)
    lookback = first - dt.timedelta(days=DEFAULT_RULES.lookback_days)
    start = F.when(F.col("variable") == "precip", observations.ntz(lookback)).otherwise(observations.ntz(first))
    grid = tables.read_grid(spark, root).where(
        (F.col("time") >= observations.ntz(lookback)) & (F.col("time") < observations.ntz(dt.date(year + 1, 1, 1)))
        & (F.col("time") >= start))
    cells = metrics.cell_readings(observations.land_grid(grid))
    return (
        cells.select("variable", "date", "lat", "lon", F.col("reading").alias("value"),
                     F.col("sum_dry").alias("sum_40"), F.col("sum_flood").alias("sum_10"))
        .where((F.col("date") >= F.lit(dt.date(year, 1, 1))) & (F.col("date") <= F.lit(dt.date(year, 12, 31))))
    )


TARGET_YEAR_FILTER_SQL = q.with_ctes(q.LANDED, q.READINGS) + """
SELECT variable, date, lat, lon, reading AS value, sum_40, sum_10 FROM (
  SELECT *,
    CASE WHEN variable = 'precip' AND count(*) OVER w40 = 40 THEN sum(reading) OVER w40 END AS sum_40,
    CASE WHEN variable = 'precip' AND count(*) OVER w10 = 10 THEN sum(reading) OVER w10 END AS sum_10
  FROM readings
  WINDOW w40 AS (PARTITION BY variable, lat, lon ORDER BY date RANGE BETWEEN INTERVAL 39 DAYS PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY variable, lat, lon ORDER BY date RANGE BETWEEN INTERVAL 9 DAYS PRECEDING AND CURRENT ROW)
) WHERE year(date) = 2023
"""


def lookback_scan(spark: SparkSession, root: str, years=range(2020, 2025)) -> DataFrame:
    """Per target year and variable: whether the grid holds the years the metrics
    need, the precipitation look-back year included."""
    years = list(years)
    needs = quality.year_needs(spark, years)
    return quality.lookback_scan(tables.read_grid(spark, root), needs, (min(years) - 1, max(years)))


LOOKBACK_SCAN_SQL = """
WITH needs AS (
  SELECT y AS target_year, v AS variable, y AS year, 'target' AS role
  FROM range(2020, 2025) r(y), (VALUES ('tmax'), ('tmin'), ('precip')) t(v)
  UNION ALL
  SELECT y, 'precip', y - 1, 'lookback' FROM range(2020, 2025) r(y)
),
present AS (
  SELECT variable, year(time) AS year, count(DISTINCT CAST(time AS DATE)) AS days
  FROM grid_obs GROUP BY ALL
)
SELECT n.target_year::INTEGER AS target_year, n.variable, n.year::INTEGER AS year, n.role,
       coalesce(p.days, 0) AS days, coalesce(p.days, 0) > 0 AS present,
       coalesce(p.days, 0) = CASE WHEN (n.year % 4 = 0 AND n.year % 100 <> 0) OR n.year % 400 = 0 THEN 366 ELSE 365 END
         AS complete
FROM needs n LEFT JOIN present p ON p.variable = n.variable AND p.year = n.year
"""


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """How much corrections and reprocessed files change the grid, per variable and day."""
    grid = tables.read_grid(spark, root)
    return quality.revision_changes(grid, bucket_count(grid, ROWS_PER_REVISION_TASK))


REVISION_CHANGES_SQL = """
WITH rows AS (
  SELECT variable, CAST(time AS DATE) AS date, lat, ((lon + 180) % 360 + 360) % 360 - 180 AS lon,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, issued_at
  FROM grid_obs
),
per_issue AS (
  SELECT variable, date, lat, lon, issued_at, max(value) AS value FROM rows GROUP BY ALL
),
per_cell AS (
  SELECT variable, date, lat, lon, count(*) AS n_issues,
         list(value ORDER BY issued_at)[1] AS v0,
         list(value ORDER BY issued_at)[-1] AS v1
  FROM per_issue GROUP BY ALL
)
SELECT variable, date,
       count(*) FILTER (WHERE n_issues > 1) AS revised_cells,
       count(*) FILTER (WHERE n_issues > 1 AND v0 IS DISTINCT FROM v1) AS changed_cells,
       max(abs(v1 - v0)) FILTER (WHERE n_issues > 1 AND v0 IS DISTINCT FROM v1) AS max_abs_change
FROM per_cell GROUP BY variable, date HAVING count(*) FILTER (WHERE n_issues > 1) > 0
"""


def grid_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed grid file: rows, missing, negative, cells, days, repeats, issue span."""
    return quality.grid_quality_report(tables.read_grid(spark, root))


GRID_QUALITY_REPORT_SQL = """
WITH distinct_rows AS (
  SELECT variable, file_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM grid_obs) GROUP BY ALL
)
SELECT g.variable, g.file_name, count(*) AS rows,
       count(*) FILTER (WHERE g.value IS NULL OR isnan(g.value)) AS missing,
       count(*) FILTER (WHERE g.value < 0 AND NOT isnan(g.value)) AS negative,
       count(DISTINCT (g.lat, ((g.lon + 180) % 360 + 360) % 360 - 180)) AS cells,
       count(DISTINCT CAST(g.time AS DATE)) AS days,
       count(*) - any_value(d.n_distinct) AS repeated,
       min(g.issued_at) AS first_issued, max(g.issued_at) AS last_issued
FROM grid_obs g JOIN distinct_rows d ON d.variable = g.variable AND d.file_name = g.file_name
GROUP BY g.variable, g.file_name
"""
