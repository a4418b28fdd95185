"""Streaming queries over a folder of input tables, one function per query.

The grid and export tables, each a file or a folder of files, are read as file
streams and applied with the streaming jobs; the maintained table is written
below the session's shared work folder and returned. The ``*_SQL`` constants
state the final tables in plain SQL, for tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cropstress.plans import metric_jobs
from cropstress.plans import sql_fragments as q
from cropstress.session import scratch_path
from cropstress.sources import tables
from cropstress.sources.warehouse import SnapshotTable
from cropstress.streaming import grid_stream, warehouse_stream

# Size of the files that a micro-batch takes together. A batch rewrites the months it touches, and files
# of a backlog often touch the same ones.
BATCH_BYTES = 8 << 30


def _table_path(root: str, name: str) -> str:
    """A table's path as a pattern: a file stream takes a single file only from a pattern,
    and a pattern also stands for a folder of files."""
    return f"{root}/{{{name}.parquet}}"


def _run_grid(spark: SparkSession, root: str, temperature: bool, precip: bool):
    base = scratch_path(spark, "streams", uuid.uuid4().hex)
    regions = metric_jobs.load_regions(spark, root) if (temperature or precip) else None
    # the metric tables read no other observations
    variables = ["tmax", "tmin"] * temperature + ["precip"] * precip or None
    canonical = grid_stream.CanonicalTable(spark, f"{base}/canonical", regions, variables)
    temp_table = (grid_stream.RegionDayTable(spark, f"{base}/temperature", grid_stream.TEMPERATURE_SCHEMA)
                  if temperature else None)
    precip_table = (grid_stream.RegionDayTable(spark, f"{base}/precip", grid_stream.PRECIP_SCHEMA)
                    if precip else None)
    stream = grid_stream.grid_file_stream(spark, _table_path(root, "grid_obs"), batch_bytes=BATCH_BYTES)
    apply = grid_stream.apply_grid_batch(canonical, regions, temp_table, precip_table)
    grid_stream.run_grid_stream(canonical.near(stream), f"{base}/checkpoint", apply)
    return canonical, temp_table, precip_table


def stream_grid_latest(spark: SparkSession, root: str) -> DataFrame:
    """The canonical observation table maintained from the grid as a stream."""
    canonical, _, _ = _run_grid(spark, root, False, False)
    return canonical.read()


STREAM_GRID_LATEST_SQL = q.with_ctes(q.LANDED) + "SELECT * FROM landed"


def stream_temperature_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily regional heat and frost metrics maintained as grid files stream in."""
    _, table, _ = _run_grid(spark, root, True, False)
    return table.read()


STREAM_TEMPERATURE_METRICS_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.stats_cte("TRUE")
) + """
SELECT location, sub_location, date,
       max(CASE WHEN variable = 'tmax' THEN mean_value END) AS tmax_mean,
       max(CASE WHEN variable = 'tmax' THEN k_hi33 / n_points END) AS hi33,
       max(CASE WHEN variable = 'tmax' THEN k_hi35 / n_points END) AS hi35,
       max(CASE WHEN variable = 'tmax' THEN k_hi40 / n_points END) AS hi40,
       max(CASE WHEN variable = 'tmin' THEN mean_value END) AS tmin_mean,
       max(CASE WHEN variable = 'tmin' THEN k_fri0 / n_points END) AS fri0
FROM stats WHERE variable IN ('tmax', 'tmin') GROUP BY location, sub_location, date
"""


def stream_precip_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily regional rain, dry-spell and flood shares maintained as files stream in."""
    _, _, table = _run_grid(spark, root, False, True)
    return table.read()


STREAM_PRECIP_METRICS_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.stats_cte("TRUE")
) + """
SELECT location, sub_location, date, mean_value AS prcp_mean, k_pl40 / n_points AS pl40,
       k_pg100 / n_points AS pg100
FROM stats WHERE variable = 'precip'
"""


def stream_warehouse_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse kept clean while export files stream in."""
    base = scratch_path(spark, "streams", uuid.uuid4().hex)
    table = SnapshotTable(spark, f"stream_{uuid.uuid4().hex[:12]}.weather", f"{base}/warehouse",
                          tables.read_history(spark, root))
    stream = warehouse_stream.line_stream(spark, _table_path(root, "metric_csv"), batch_bytes=BATCH_BYTES)
    apply = warehouse_stream.apply_export_batch(table, f"{base}/quarantine")
    warehouse_stream.run_export_stream(stream, f"{base}/checkpoint", apply)
    return table.read()


STREAM_WAREHOUSE_UPSERT_SQL = q.with_ctes(q.CSV_PARSED) + """,
appended AS (
  SELECT * FROM metric_history
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM metric_history) + row_number() OVER (ORDER BY file_name, line_no) AS id,
         ts, date, type, location, sub_location, sub_sub_location, crop, value
  FROM csv_rows
)
SELECT * FROM appended
WHERE id IN (SELECT max(id) FROM appended GROUP BY date, type, location, sub_location, sub_sub_location, crop)
   OR CAST(date AS TIMESTAMP) > ts
"""
