"""Restarted jobs: a second run of the same annual load, CSV load or backfill
applies nothing twice and ends with the same table."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from cropstress.operators import warehouse
from cropstress.operators.warehouse import keep_latest
from cropstress.plans import runs, warehouse_jobs
from cropstress.schemas import METRIC_HISTORY
from cropstress.sources import tables
from cropstress.sources.warehouse import SnapshotTable, max_id, with_new_ids


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def inputs(spark, root):
    return (tables.read_grid(spark, root), tables.read_shapes(spark, root),
            tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_annual_run_restart_does_not_append_twice(spark, root, tmp_path):
    table = SnapshotTable(spark, "annual_test.weather", str(tmp_path / "wh"), tables.read_history(spark, root))
    first = runs.annual_refresh_run(table, str(tmp_path / "exports"), *inputs(spark, root), job_id="a")
    expected = rows_of(first, first.columns)
    again = runs.annual_refresh_run(SnapshotTable(spark, "annual_test.weather", str(tmp_path / "wh")),
                                    str(tmp_path / "exports"), *inputs(spark, root), job_id="a")
    assert rows_of(again, again.columns) == expected
    assert os.path.isdir(tmp_path / "exports" / "2023-2024-02-01T060000")
    spark.sql("DROP VIEW IF EXISTS annual_test.weather")


def test_annual_run_fails_without_target_year(spark, root, tmp_path):
    table = SnapshotTable(spark, "annual_fail.weather", str(tmp_path / "wh"), tables.read_history(spark, root))
    with pytest.raises(ValueError, match="no rows in 2030"):
        runs.annual_refresh_run(table, str(tmp_path / "exports"), *inputs(spark, root), year=2030)


def test_csv_load_restart_appends_each_file_once(spark, root, tmp_path):
    lines = tables.read_metric_csv(spark, root)
    table = SnapshotTable(spark, "csvload_test.weather", str(tmp_path / "wh"), tables.read_history(spark, root))
    first = runs.load_export_files(table, lines, str(tmp_path / "quarantine"))
    n = first.count()
    again = runs.load_export_files(SnapshotTable(spark, "csvload_test.weather", str(tmp_path / "wh")), lines,
                                   str(tmp_path / "quarantine"))
    assert again.count() == n
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0
    spark.sql("DROP VIEW IF EXISTS csvload_test.weather")


def test_backfill_resumes_unfinished_years(spark, root, tmp_path):
    out = str(tmp_path / "backfill")
    runs.backfill_years(spark, out, *inputs(spark, root), years=[2021])
    marker = os.path.join(out, "year=2021", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    full = runs.backfill_years(spark, out, *inputs(spark, root), years=[2020, 2021, 2022])
    assert os.path.getmtime(marker) == stamp
    fresh = runs.backfill_years(spark, str(tmp_path / "fresh"), *inputs(spark, root), years=[2020, 2021, 2022])
    assert rows_of(full, full.columns) == rows_of(fresh, fresh.columns)
    assert full.count() == full.distinct().count()


def metric_row(number, day, value, stamp=datetime(2024, 1, 5)):
    return (number, stamp, day, "TMAX", "XA", "North", "", "corn", value)


def test_a_load_leaves_other_months_files_in_place(spark, tmp_path):
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    seed = spark.createDataFrame([metric_row(1, march, 1.0), metric_row(2, april, 2.0), metric_row(3, None, 3.0)], METRIC_HISTORY)
    table = SnapshotTable(spark, "months_test.weather", str(tmp_path / "wh"), seed)
    runs.clean(table)
    before = {(r["month"], r["load"]) for r in table.parts().collect()}
    held = table.read()
    after = runs.refresh(table, spark.createDataFrame([metric_row(None, april, 4.0)], METRIC_HISTORY), tag="a")
    assert rows_of(after, ["id", "value"]) == [(1, 1.0), (3, 3.0), (4, 4.0)]
    # a reader of the old table is not disturbed
    assert rows_of(held, ["id", "value"]) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    parts = {(r["month"], r["load"]) for r in table.parts().collect()}
    assert {month for month, _ in before - parts} == {month for month, _ in parts - before} == {202304}
    spark.sql("DROP VIEW IF EXISTS months_test.weather")


def test_audit_by_hand(spark):
    march = [date(2023, 3, d) for d in range(1, 7)]
    row = lambda number, day, value, finer="": (*metric_row(number, day, value)[:6], finer, *metric_row(number, day, value)[7:])
    expected = spark.createDataFrame(
        [row(None, march[0], 1.0), row(None, march[1], 2.0), row(None, march[2], None), row(None, march[3], 4.0), row(None, march[5], None)], METRIC_HISTORY)
    stored = spark.createDataFrame(
        [row(1, march[0], 1.0000001), row(2, march[1], 2.1), row(3, march[2], 3.0), row(4, march[3], 4.0, None), row(5, march[5], None)], METRIC_HISTORY)
    got = warehouse.warehouse_audit(expected, stored)
    assert sorted((r.date.day, r.sub_sub_location, r.status, r.expected_value, r.stored_value, r.id) for r in got.collect() if r.date.day < 4) == [
        (2, "", "different", 2.0, 2.1, 2), (3, "", "different", None, 3.0, 3)]
    assert {(r.sub_sub_location, r.status, r.id) for r in got.where("date = '2023-03-04'").collect()} == {("", "missing", None), (None, "unexpected", 4)}
    assert got.count() == 4


def test_cleaning_reaches_months_that_grew_without_it(spark, tmp_path):
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    table = SnapshotTable(spark, "grown_test.weather", str(tmp_path / "wh"), spark.createDataFrame([], METRIC_HISTORY))
    assert runs.clean(table).count() == 0 and table.last_id() == 0
    table.commit(spark.createDataFrame([metric_row(1, march, 1.0), metric_row(2, march, 2.0)], METRIC_HISTORY))
    table.commit(spark.createDataFrame([metric_row(3, march, 3.0)], METRIC_HISTORY))
    assert rows_of(table.read(), ["id"]) == [(1,), (2,), (3,)]
    table.commit(spark.createDataFrame([metric_row(4, april, 4.0)], METRIC_HISTORY), keep_latest)
    assert rows_of(table.read(), ["id"]) == [(3,), (4,)]
    assert table.parts().where("NOT clean").isEmpty()
    spark.sql("DROP VIEW IF EXISTS grown_test.weather")


def test_loads_that_start_from_the_same_snapshot_are_both_kept(spark, tmp_path, monkeypatch):
    march = date(2023, 3, 1)
    seed = spark.createDataFrame([metric_row(7, march, 1.0)], METRIC_HISTORY)
    table = SnapshotTable(spark, "same_start.weather", str(tmp_path / "wh"), seed)
    prepare, others = SnapshotTable._prepare, [2.0, 3.0]

    def overtaken(self, base, *rest):
        snap = prepare(self, base, *rest)
        if others:  # another job commits between this one's start and its end
            value = others.pop()
            row = spark.createDataFrame([metric_row(None, date(2023, 3, int(value)), value)], METRIC_HISTORY)
            runs.refresh(SnapshotTable(spark, "same_start.weather", str(tmp_path / "wh"), seed), row)
        return snap

    monkeypatch.setattr(SnapshotTable, "_prepare", overtaken)
    row = spark.createDataFrame([metric_row(None, march, 4.0)], METRIC_HISTORY)
    after = runs.refresh(table, row, tag="mine")
    assert sorted(r["value"] for r in after.collect()) == [2.0, 3.0, 4.0]
    ids = [r["id"] for r in after.collect()]
    assert len(set(ids)) == 3 and min(ids) > 7
    assert rows_of(spark.table("same_start.weather"), ["id"]) == rows_of(after, ["id"])
    assert table.newest() == 3 and table.holds("mine")
    # the same load again adds nothing
    assert rows_of(runs.refresh(table, row, tag="mine"), ["id"]) == rows_of(after, ["id"])


def test_jobs_at_the_same_time_keep_the_rows_of_all(spark, root):
    got = warehouse_jobs.concurrent_refresh(spark, root)
    history = tables.read_history(spark, root)
    added = with_new_ids(warehouse_jobs.backfill_years(spark, root), max_id(history), ["ts", "date", "type"])
    expected = keep_latest(history.unionByName(added.select(*history.columns)))
    columns = [c for c in expected.columns if c != "id"]
    key = lambda df: sorted(tuple(str(round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.select(*columns).collect())
    assert key(got) == key(expected)
    assert got.select("id").distinct().count() == got.count()
