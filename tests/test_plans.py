"""Physical plan checks: no Python or cartesian operators in the metric plans, one
exchange of grid rows for landing and all rolling windows, filters reaching the
Parquet scan, and per-key choices made without single-task steps."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from cropstress.operators import timeseries, warehouse
from cropstress.plans import grid_jobs, metric_jobs, regional, warehouse_jobs
from cropstress.sources import export_files, tables


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def grid_exchanges(plan: str) -> int:
    """Exchanges that move grid rows: hash partitioning on the cell bins."""
    return len(re.findall(r"Exchange hashpartitioning\(variable#\d+, lat_bin#\d+L?, lon_bin#\d+L?", plan))


def test_flagship_plan(spark, root):
    plan = plan_text(metric_jobs.metric_run(spark, root).metrics)
    for name in FORBIDDEN:
        assert name not in plan
    # each grid row moves once: temperatures in one exchange, rain in the other
    assert grid_exchanges(plan) == 2
    assert "LessThan(time," in plan and "GreaterThanOrEqual(time," in plan
    assert "GreaterThanOrEqual(lat," in plan and "LessThanOrEqual(lon," in plan


def test_rolling_windows_share_the_landing_shuffle(spark, root):
    plan = plan_text(grid_jobs.rolling_precip_features(spark, root))
    assert grid_exchanges(plan) == 1
    assert plan.count("Exchange") == 1


def test_target_year_windows_add_no_exchange(spark, root):
    plan = plan_text(grid_jobs.target_year_filter(spark, root))
    assert plan.count("Exchange") == 2  # one of rain, one of the other variables


def test_only_rain_passes_the_rolling_windows(spark, root):
    plan = plan_text(metric_jobs.metric_run(spark, root).metrics)
    rain, others = (re.search(rf"PushedFilters: \[[^\n]*{f}\(variable,precip\)", plan) for f in ("[^t]EqualTo", "Not\\(EqualTo"))
    assert rain and others
    sums = [line for line in plan.splitlines() if "Window [" in line and "sum(reading" in line]
    assert len(sums) == 1 and "Union" in plan


def test_masks_are_broadcast_when_small(spark, root):
    regions = metric_jobs.load_regions(spark, root)
    assert regions.mask_bound < 2_000_000
    stats = regional.region_stats(tables.read_grid(spark, root), regions, 2023)
    assert "BroadcastHashJoin" in plan_text(stats)


def test_days_are_counted_in_bitmaps(spark, root):
    for report in (warehouse_jobs.series_gap_check(spark, root), grid_jobs.lookback_scan(spark, root)):
        plan = plan_text(report)
        assert "bitmap_construct_agg" in plan and "distinct" not in plan and "Expand" not in plan
    old = spark.sql("SELECT 1 AS k, explode(array(DATE'1850-01-01', DATE'1850-01-01', DATE'1969-12-31', DATE'2150-05-05', NULL)) AS date")
    assert tuple(timeseries.day_counts(old, ["k"]).first()) == (1, 3, dt.date(1850, 1, 1), dt.date(2150, 5, 5))


def test_keep_latest_uses_no_window(spark, root):
    plan = plan_text(warehouse.keep_latest(tables.read_history(spark, root)))
    assert "Window" not in plan
    assert "SinglePartition" not in plan


def test_ordered_export_has_no_single_partition_step(spark, root):
    plan = plan_text(warehouse_jobs.ordered_export(spark, root))
    assert "SinglePartition" not in plan


def test_large_masks_fall_back_to_shuffled_joins(spark, root):
    from dataclasses import replace

    from cropstress.operators import metrics

    regions = metric_jobs.load_regions(spark, root)
    grid = tables.read_grid(spark, root)
    small = metrics.heat_index(regional.region_stats(grid, regions, 2023, ["tmax"]))
    big = replace(regions, broadcast_rows=0)
    shuffled = metrics.heat_index(regional.region_stats(grid, big, 2023, ["tmax"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(shuffled)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_revision_tasks_grow_with_the_grid(spark, root, monkeypatch):
    monkeypatch.setattr(grid_jobs, "ROWS_PER_REVISION_TASK", 100)
    tasks = -(-tables.read_grid(spark, root).count() // 100)
    plan = plan_text(grid_jobs.revision_changes(spark, root))
    assert re.search(rf"hashpartitioning\(variable#\d+, date#\d+, lat_bin#\d+L?, lon_bin#\d+L?, {tasks}\)", plan)


def test_the_task_that_writes_an_export_file_sorts_nothing(spark, tmp_path, monkeypatch):
    write, plans = DataFrameWriter.text, []
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, path: (plans.append(plan_text(self._df)), write(self, path)))
    lines = spark.range(1, 20_001, 1, 16).selectExpr("20001 - id AS line_no", "CAST(20001 - id AS STRING) AS line")
    export_files.write_export_file(lines, str(tmp_path / "file"))
    assert len(plans) == 1 and "Sort" not in plans[0]
    written, = (tmp_path / "file").glob("*.txt")
    assert written.read_text().splitlines() == [str(i) for i in range(1, 20_001)]
