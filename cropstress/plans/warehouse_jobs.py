"""Warehouse queries over a folder of input tables, one function per query.

Each function takes a session and the folder holding ``metric_history``,
``metric_csv`` and the grid inputs. Jobs that write (tables, export files,
quarantines) put their output in a fresh folder below the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back. The
``*_SQL`` constants state the same results in plain SQL, for tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.operators import timeseries, warehouse
from cropstress.operators.ordering import number_rows
from cropstress.plans import runs
from cropstress.plans import sql_fragments as q
from cropstress.plans.metric_jobs import COUNTRIES, RUN_TS, YEAR
from cropstress.session import scratch_path
from cropstress.sources import export_files, tables
from cropstress.sources import warehouse as sinks
from cropstress.sources.warehouse import SnapshotTable

BUSINESS_KEY_SQL = "date, type, location, sub_location, sub_sub_location, crop"


def _history(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_history(spark, root)


def _fresh_name(prefix: str) -> tuple[str, str]:
    token = uuid.uuid4().hex[:12]
    return f"{prefix}_{token}", token


def _warehouse(spark: SparkSession, root: str) -> SnapshotTable:
    """A warehouse table named ``warehouse_<token>.weather`` seeded with metric_history."""
    db, token = _fresh_name("warehouse")
    return SnapshotTable(spark, f"{db}.weather", scratch_path(spark, "warehouse", token), _history(spark, root))


def keep_latest(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the warehouse with the newest insert per business key plus every
    forward-dated row."""
    return runs.clean(_warehouse(spark, root))


KEEP_LATEST_SQL = f"""
SELECT * FROM metric_history
WHERE id IN (SELECT max(id) FROM metric_history GROUP BY {BUSINESS_KEY_SQL})
   OR CAST(date AS TIMESTAMP) > ts
"""


def current_metric_value(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored value per business key and how many rows compete for it."""
    return warehouse.current_metric_value(_history(spark, root))


CURRENT_METRIC_VALUE_SQL = f"""
WITH w AS (SELECT {BUSINESS_KEY_SQL}, max(id) AS id, count(*) AS n_rows FROM metric_history
           GROUP BY {BUSINESS_KEY_SQL})
SELECT w.date, w.type, w.location, w.sub_location, w.sub_sub_location, w.crop, w.id, h.ts, h.value, w.n_rows
FROM w JOIN metric_history h ON h.id = w.id
"""


def history_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Business keys stored more than once and how their rows disagree."""
    return warehouse.history_key_conflicts(_history(spark, root))


HISTORY_KEY_CONFLICTS_SQL = f"""
SELECT {BUSINESS_KEY_SQL}, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE CAST(date AS TIMESTAMP) > ts) AS forward_rows
FROM metric_history GROUP BY {BUSINESS_KEY_SQL} HAVING count(*) > 1
"""


def forward_dated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows dated after the run that wrote them."""
    return warehouse.forward_dated_rows(_history(spark, root))


FORWARD_DATED_ROWS_SQL = "SELECT * FROM metric_history WHERE CAST(date AS TIMESTAMP) > ts"


def in_season_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows inside their crop's growing season."""
    return warehouse.in_season_metrics(_history(spark, root), tables.read_crop_seasons(spark, root))


IN_SEASON_METRICS_SQL = """
SELECT h.* FROM metric_history h JOIN crop_seasons s ON s.crop = h.crop
WHERE CASE WHEN s.start_month <= s.end_month
           THEN month(h.date) BETWEEN s.start_month AND s.end_month
           ELSE month(h.date) >= s.start_month OR month(h.date) <= s.end_month END
"""


def series_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse series whose days do not cover their own date range."""
    return timeseries.series_gap_check(_history(spark, root))


SERIES_GAP_CHECK_SQL = """
SELECT ts, type, location, sub_location, sub_sub_location, crop,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days,
       (max(date) - min(date)) + 1 AS expected,
       (max(date) - min(date)) + 1 - count(DISTINCT date) AS missing,
       (max(date) - min(date)) + 1 = count(DISTINCT date) AS complete
FROM metric_history GROUP BY ts, type, location, sub_location, sub_sub_location, crop
"""


def consolidate_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Mean value per run stamp and business key."""
    return warehouse.consolidate_duplicates(_history(spark, root))


CONSOLIDATE_DUPLICATES_SQL = f"""
SELECT ts, {BUSINESS_KEY_SQL}, avg(value) AS value FROM metric_history
WHERE ts IS NOT NULL AND date IS NOT NULL AND type IS NOT NULL AND location IS NOT NULL
  AND sub_location IS NOT NULL AND sub_sub_location IS NOT NULL AND crop IS NOT NULL
GROUP BY ts, {BUSINESS_KEY_SQL}
"""


def export_projection(spark: SparkSession, root: str) -> DataFrame:
    """The eight export columns with the stamp cut to whole seconds."""
    return warehouse.export_projection(_history(spark, root))


EXPORT_PROJECTION_SQL = f"""
SELECT date_trunc('second', ts) AS ts, {BUSINESS_KEY_SQL}, value FROM metric_history
"""


def ordered_export(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated rows numbered in export order (run stamp, business key)."""
    rows = warehouse.consolidate_duplicates(_history(spark, root))
    numbered = number_rows(rows, warehouse.EXPORT_ORDER, start=1, name="seq")
    return numbered.select("seq", *rows.columns)


ORDERED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, {BUSINESS_KEY_SQL}) AS seq, * FROM ({CONSOLIDATE_DUPLICATES_SQL})
"""


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated warehouse rows as one pipe-delimited export file and
    return its lines as written."""
    rows = warehouse.consolidate_duplicates(_history(spark, root))
    path = scratch_path(spark, "exports", uuid.uuid4().hex)
    export_files.write_export_file(export_files.export_lines(rows), path)
    return export_files.read_export_files(spark, path).select("line_no", "line")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Parse export lines into typed metric rows; rejected lines go to a quarantine."""
    rows, rejected = export_files.parse_lines(tables.read_metric_csv(spark, root))
    rejected.write.mode("overwrite").parquet(scratch_path(spark, "quarantine", uuid.uuid4().hex))
    return rows


def csv_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Append every parsed export line to the warehouse under new ids."""
    table = _warehouse(spark, root)
    quarantine = scratch_path(spark, "quarantine", uuid.uuid4().hex)
    return runs.load_export_files(table, tables.read_metric_csv(spark, root), quarantine)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append metric_history's metric columns to a new schema-qualified SQL table."""
    db, token = _fresh_name("sqlwh")
    name = f"{db}.weather"
    sinks.create_sql_table(spark, name, scratch_path(spark, "sql_tables", token, "weather"))
    return sinks.append_sql_table(spark, name, _history(spark, root))


TABLE_APPEND_SQL = f"SELECT ts, {BUSINESS_KEY_SQL}, value FROM metric_history"


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Drop and recreate a SQL table from the column map and fill it, twice; the
    second run leaves the same table."""
    db, token = _fresh_name("sqlwh")
    name = f"{db}.weather"
    base = scratch_path(spark, "sql_tables", token)
    sinks.replace_sql_table(spark, name, base, _history(spark, root))
    return sinks.replace_sql_table(spark, name, base, _history(spark, root))


TABLE_REPLACE_SQL = TABLE_APPEND_SQL


def _grid_inputs(spark: SparkSession, root: str):
    return (tables.read_grid(spark, root), tables.read_shapes(spark, root),
            tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Append the target year's metrics to the warehouse and delete what they supersede."""
    return runs.refresh_warehouse(_warehouse(spark, root), *_grid_inputs(spark, root), YEAR, RUN_TS,
                                  COUNTRIES)


def annual_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The yearly end-to-end run, ending in the cleaned warehouse table."""
    table = _warehouse(spark, root)
    exports = scratch_path(spark, "exports", uuid.uuid4().hex)
    return runs.annual_refresh_run(table, exports, *_grid_inputs(spark, root), YEAR, RUN_TS, COUNTRIES)


def backfill_years(spark: SparkSession, root: str) -> DataFrame:
    """The metric table of 2020 to 2023 under one run stamp, one partition per year."""
    out = scratch_path(spark, "backfill", uuid.uuid4().hex)
    return runs.backfill_years(spark, out, *_grid_inputs(spark, root), range(2020, 2024), RUN_TS,
                               COUNTRIES)


def concurrent_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse by one job per country and year from 2020 to 2023, all at once."""
    return runs.refresh_concurrently(_warehouse(spark, root), *_grid_inputs(spark, root), range(2020, 2024), RUN_TS,
                                     COUNTRIES)


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse value of 2020 to 2023 that is missing, outdated or without basis."""
    stored = current_metric_value(spark, root).where(F.year("date").between(2020, 2023))
    return warehouse.warehouse_audit(backfill_years(spark, root), stored)


CSV_SCAN_SQL = q.with_ctes(q.CSV_PARSED) + "SELECT * FROM csv_rows"

CSV_TABLE_LOAD_SQL = q.with_ctes(q.CSV_PARSED) + """
SELECT * FROM metric_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM metric_history) + row_number() OVER (ORDER BY file_name, line_no) AS id,
       ts, date, type, location, sub_location, sub_sub_location, crop, value
FROM csv_rows
"""

REFRESH_WAREHOUSE_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.STATS, q.STACKED, q.CATALOG, q.METRIC_ROWS,
    q.REFRESHED,
) + "SELECT * FROM refreshed"

# The text round trip of the export keeps every value exactly.
ANNUAL_REFRESH_RUN_SQL = REFRESH_WAREHOUSE_SQL

BACKFILL_YEARS_SQL = q.with_ctes(
    q.ENTRIES, q.LOOKUP, q.MASKS, q.LANDED, q.READINGS, q.stats_cte("year(w.date) BETWEEN 2020 AND 2023"),
    q.STACKED, q.CATALOG, q.METRIC_ROWS,
) + "SELECT * FROM metric_rows"

WAREHOUSE_AUDIT_SQL = f"""
WITH expected AS (SELECT * FROM ({BACKFILL_YEARS_SQL})),
stored AS (SELECT * FROM ({CURRENT_METRIC_VALUE_SQL}) WHERE year(date) BETWEEN 2020 AND 2023),
matched AS (
  SELECT coalesce(e.date, s.date) AS date, coalesce(e.type, s.type) AS type, coalesce(e.location, s.location) AS location,
         coalesce(e.sub_location, s.sub_location) AS sub_location,
         coalesce(e.sub_sub_location, s.sub_sub_location) AS sub_sub_location, coalesce(e.crop, s.crop) AS crop,
         CASE WHEN s.id IS NULL THEN 'missing' WHEN e.ts IS NULL THEN 'unexpected'
              WHEN (e.value IS NULL) <> (s.value IS NULL) OR abs(e.value - s.value) > 0.000001 THEN 'different' END AS status,
         e.value AS expected_value, s.value AS stored_value, s.id, s.ts
  FROM expected e FULL JOIN stored s ON e.date = s.date AND e.type = s.type AND e.location = s.location
    AND e.sub_location = s.sub_location AND e.crop = s.crop AND e.sub_sub_location IS NOT DISTINCT FROM s.sub_sub_location
)
SELECT * FROM matched WHERE status IS NOT NULL
"""
