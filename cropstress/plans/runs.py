"""Composite warehouse jobs: refresh, CSV load, the annual end-to-end run and the
multi-year backfill.

Every job that changes the warehouse ends in one snapshot swap
(``SnapshotTable.commit``): readers see the old or the new table, never a mix,
and the snapshot records which loads it holds so a restart does not apply a load
twice.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.operators import quality, warehouse
from cropstress.plans import regional
from cropstress.schemas import METRIC_COLUMNS
from cropstress.session import path_exists, work_files_removed
from cropstress.sources import export_files
from cropstress.sources.warehouse import SnapshotTable

log = logging.getLogger(__name__)

def refresh(table: SnapshotTable, run_rows: DataFrame, tag: str | None = None) -> DataFrame:
    """Append a run's metric rows with new ids, keep what the cleanup keeps, and
    swap the table to the result. With ``tag``, a table that already holds that
    load is returned unchanged."""
    if tag is not None and table.holds(tag):
        log.info("load %s already applied to %s", tag, table.name)
        return table.read()
    rows = run_rows.select(*METRIC_COLUMNS, *([F.lit(tag).alias("tag")] if tag else []))
    return table.commit(rows, warehouse.keep_latest, (tag,) if tag else ())


def clean(table: SnapshotTable) -> DataFrame:
    """Reduce the table to the rows the cleanup keeps."""
    return table.commit(clean=warehouse.keep_latest)


def refresh_warehouse(table: SnapshotTable, grid, shape_files, crop_regions, crop_seasons,
                      year: int = regional.DEFAULT_YEAR, run_ts="2024-02-01 06:00:00",
                      countries=regional.catalog.DEFAULT_COUNTRIES, job_id: str | None = None) -> DataFrame:
    """Compute a year's metrics and refresh the warehouse with them; a rerun replaces
    older values rather than adding rows. ``job_id`` names one run of the job: a restart
    that passes it again finds its load applied and leaves the table as it is."""
    with work_files_removed(table.spark):
        run = regional.regional_weather_metrics(grid, shape_files, crop_regions, crop_seasons, year, run_ts,
                                                countries)
        return refresh(table, run.metrics, tag=job_id and f"job:{job_id}")


def refresh_concurrently(table: SnapshotTable, grid, shape_files, crop_regions, crop_seasons, years,
                         run_ts="2024-02-01 06:00:00", countries=regional.catalog.DEFAULT_COUNTRIES) -> DataFrame:
    """Refresh the warehouse by one job per country and year, all at the same time.

    Each job computes and commits by itself, as jobs of several applications on one
    catalog would; none waits for another before it has rows to add. The first failure is
    raised once all jobs have ended, and the rows of those that succeeded stay.
    """
    def job(country: str, year: int) -> None:
        refresh_warehouse(table, grid, shape_files, crop_regions, crop_seasons, year, run_ts, [country])

    jobs = [(country, year) for country in countries for year in years]
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(table.spark)(job), *each) for each in jobs]
    for done in started:
        done.result()
    return table.read()


def load_export_files(table: SnapshotTable, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Append parsed export lines to the warehouse under new ids; rejected lines
    are written to ``quarantine_path`` with file name, line number and text.

    Files already loaded into the table (by name) are skipped, so a restarted
    load appends each file once. Nothing is deduplicated. A file loaded again after a stop
    replaces its rejected lines.
    """
    tag = F.concat(F.lit("file:"), F.col("file_name")).alias("tag")
    lines = lines.join(table.loads(), tag == F.col("tag"), "left_anti")
    rows, rejected = export_files.parse_lines(lines)
    export_files.quarantine(rejected, quarantine_path, "file_name")
    return table.commit(rows.select("*", tag), tags=lines.select(tag).distinct(), order=["file_name", "line_no"])


def check_inputs(grid: DataFrame, year: int, variables=regional.VARIABLES) -> DataFrame:
    """Year coverage of the grid for one target year; fails when a variable has no
    row in the year and logs a missing look-back year."""
    spark = grid.sparkSession
    report = quality.lookback_scan(grid, quality.year_needs(spark, [year], variables), (year - 1, year))
    rows = report.collect()  # one row per variable and needed year
    absent = [r["variable"] for r in rows if r["role"] == "target" and not r["present"]]
    if absent:
        raise ValueError(f"grid has no rows in {year} for: {', '.join(sorted(absent))}")
    for r in rows:
        if r["role"] == "lookback" and not r["present"]:
            log.warning("look-back year %s of %s is missing; early windows will not fill",
                        r["year"], r["variable"])
    return report


def annual_refresh_run(table: SnapshotTable, export_dir: str, grid, shape_files, crop_regions,
                       crop_seasons, year: int = regional.DEFAULT_YEAR, run_ts="2024-02-01 06:00:00",
                       countries=regional.catalog.DEFAULT_COUNTRIES, job_id: str | None = None) -> DataFrame:
    """The yearly run: check inputs, compute the metrics, write them as one pipe
    export file (with a report of catalogue rows lacking a usable shape next to
    it), read it back, append it with new ids and clean.

    The export goes to ``export_dir/<year>-<stamp>``. A restart that passes the same
    ``job_id`` does not append the export twice; any other run replaces older values.
    """
    check_inputs(grid, year)
    tags = [f"job:{job_id}"] if job_id else []
    if tags and table.holds(tags[0]):
        log.info("job %s already loaded", job_id)
        return table.read()
    with work_files_removed(table.spark):
        run = regional.regional_weather_metrics(grid, shape_files, crop_regions, crop_seasons, year, run_ts,
                                                countries)
        consolidated = warehouse.consolidate_duplicates(warehouse.export_projection(run.metrics))
        stamp = str(run_ts).replace(" ", "T").replace(":", "")
        path = f"{export_dir.rstrip('/')}/{year}-{stamp}"
        export_files.write_export_file(export_files.export_lines(consolidated), path)
        run.unusable_regions.write.mode("overwrite").parquet(f"{path}_unusable_regions")
        lines = export_files.read_export_files(grid.sparkSession, path)
        rows, rejected = export_files.parse_lines(lines)
        rejected.write.mode("overwrite").parquet(f"{path}_rejected")
        return refresh(table, rows, tags[0] if tags else None)


def backfill_years(spark: SparkSession, out: str, grid, shape_files, crop_regions, crop_seasons,
                   years=range(2020, 2024), run_ts="2024-02-01 06:00:00",
                   countries=regional.catalog.DEFAULT_COUNTRIES) -> DataFrame:
    """The metric table of every year in ``years`` under one run stamp, written as
    one partition per year below ``out``.

    A year finished under the same stamp and countries is skipped, so a restart after a
    stop resumes with the unfinished years and ends with the same output; any other
    year is written anew. Regions
    and masks are resolved once for all years.
    """
    with work_files_removed(spark):
        regions = regional.build_regions(shape_files, crop_regions, countries)
        for year in years:
            part = f"{out.rstrip('/')}/year={year}"
            record, settings = f"{out.rstrip('/')}/_runs/year={year}", f"{run_ts} {' '.join(sorted(countries))}"
            if path_exists(spark, record) and spark.read.schema("value STRING").text(record).where(F.col("value") == settings).count():
                log.info("year %s already written", year)
                continue
            run = regional.regional_weather_metrics(grid, shape_files, crop_regions, crop_seasons, year,
                                                    run_ts, countries, regions=regions)
            # until the year is whole, its record names no settings
            for value, write in (("", True), (settings, False)):
                spark.createDataFrame([(value,)], "value STRING").write.mode("overwrite").text(record)
                if write:
                    run.metrics.write.mode("overwrite").parquet(part)
    return spark.read.parquet(out).select(*METRIC_COLUMNS)
