"""Streaming jobs over inputs split into several files: arrival order does not
matter (late originals after their corrections), a restart on the same checkpoint
resumes without losing or repeating rows, and the final tables equal the batch
results."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cropstress.operators import metrics, observations, warehouse
from cropstress.plans import metric_jobs, regional, runs, stream_jobs
from cropstress.sources import export_files, tables
from cropstress.sources.warehouse import SnapshotTable, max_id, with_new_ids
from cropstress.streaming import grid_stream, warehouse_stream


def split_by_file(table_path: str, out_dir: str, chunks: int, shuffle: bool, seed: int = 7) -> list[str]:
    """Write the rows of each group of source files as one Parquet file, in the
    order they should arrive (later files get later modification times)."""
    table = pq.read_table(table_path)
    names = sorted(set(table.column("file_name").to_pylist()))
    if shuffle:
        random.Random(seed).shuffle(names)
    size = -(-len(names) // chunks)
    paths = []
    for i in range(chunks):
        group = names[i * size:(i + 1) * size]
        if not group:
            continue
        part = table.filter(pc.is_in(table.column("file_name"), value_set=pa.array(group)))
        path = os.path.join(out_dir, f"chunk-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def run_grid(spark, source, base, regions=None):
    canonical = grid_stream.CanonicalTable(spark, f"{base}/canonical")
    temp = grid_stream.RegionDayTable(spark, f"{base}/temperature", grid_stream.TEMPERATURE_SCHEMA)
    precip = grid_stream.RegionDayTable(spark, f"{base}/precip", grid_stream.PRECIP_SCHEMA)
    stream = grid_stream.grid_file_stream(spark, source)
    apply = grid_stream.apply_grid_batch(canonical, regions, temp if regions else None, precip if regions else None)
    grid_stream.run_grid_stream(stream, f"{base}/checkpoint", apply)
    return canonical, temp, precip


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_grid_stream_out_of_order_with_restart(spark, root, tmp_path):
    source = tmp_path / "incoming"
    staged = tmp_path / "staged"
    source.mkdir()
    staged.mkdir()
    paths = split_by_file(os.path.join(root, "grid_obs.parquet"), str(staged), 6, shuffle=True)
    base = str(tmp_path / "state")
    for p in paths[:3]:
        os.link(p, source / os.path.basename(p))
    run_grid(spark, str(source), base)
    for p in paths[3:]:
        os.link(p, source / os.path.basename(p))
    canonical, _, _ = run_grid(spark, str(source), base)
    cols = ["variable", "date", "lat", "lon", "value", "issued_at", "file_name"]
    expected = observations.land_grid(tables.read_grid(spark, root))
    assert rows_of(canonical.read(), cols) == rows_of(expected, cols)


def test_metric_streams_equal_batch(spark, root, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    split_by_file(os.path.join(root, "grid_obs.parquet"), str(source), 4, shuffle=True, seed=11)
    regions = metric_jobs.load_regions(spark, root)
    _, temp, precip = run_grid(spark, str(source), str(tmp_path / "state"), regions)
    stats = regional.region_stats(tables.read_grid(spark, root), regions, None)
    heat, frost = metrics.heat_index(stats), metrics.frost_risk(stats)
    keys = ["location", "sub_location", "date"]
    expected_temp = heat.join(frost, keys, "full")
    cols_t = keys + ["tmax_mean", "hi33", "hi35", "hi40", "tmin_mean", "fri0"]
    got, want = rows_of(temp.read(), cols_t), rows_of(expected_temp, cols_t)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3]
        assert a[3:] == pytest.approx(b[3:], nan_ok=True)
    expected_precip = metrics.dry_spell_risk(stats).join(metrics.flood_risk(stats), keys)
    cols_p = keys + ["prcp_mean", "pl40", "pg100"]
    got, want = rows_of(precip.read(), cols_p), rows_of(expected_precip, cols_p)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


def test_warehouse_stream_applies_each_file_once(spark, root, tmp_path):
    source = tmp_path / "incoming"
    staged = tmp_path / "staged"
    source.mkdir()
    staged.mkdir()
    paths = split_by_file(os.path.join(root, "metric_csv.parquet"), str(staged), 3, shuffle=False)
    history = tables.read_history(spark, root)
    table = SnapshotTable(spark, "stream_test.weather", str(tmp_path / "warehouse"), history)
    checkpoint = str(tmp_path / "checkpoint")
    apply = warehouse_stream.apply_export_batch(table, str(tmp_path / "quarantine"))
    os.link(paths[0], source / os.path.basename(paths[0]))
    warehouse_stream.run_export_stream(warehouse_stream.line_stream(spark, str(source)), checkpoint, apply)
    for p in paths[1:]:
        os.link(p, source / os.path.basename(p))
    warehouse_stream.run_export_stream(warehouse_stream.line_stream(spark, str(source)), checkpoint, apply)
    # replaying a batch that is already applied changes nothing
    before = table.read().count()
    apply(tables.read_metric_csv(spark, root), 0)
    assert table.read().count() == before

    rows, _ = export_files.parse_lines(tables.read_metric_csv(spark, root))
    added = with_new_ids(rows, max_id(history), ["file_name", "line_no"])
    expected = warehouse.keep_latest(history.unionByName(added.select(*history.columns)))
    cols = [c for c in expected.columns]
    assert rows_of(table.read(), cols) == rows_of(expected, cols)
    spark.sql("DROP VIEW IF EXISTS stream_test.weather")


def test_refresh_twice_gives_same_rows(spark, root, tmp_path):
    inputs = (tables.read_grid(spark, root), tables.read_shapes(spark, root),
              tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))
    table = SnapshotTable(spark, "refresh_test.weather", str(tmp_path / "wh"), tables.read_history(spark, root))
    first = runs.refresh_warehouse(table, *inputs, job_id="january")
    cols = [c for c in first.columns if c != "id"]
    a = rows_of(first, cols)
    again = SnapshotTable(spark, "refresh_test.weather", str(tmp_path / "wh"))
    # a restart of the same job is recognised and not applied twice
    assert runs.refresh_warehouse(again, *inputs, job_id="january").agg({"id": "max"}).first() == first.agg({"id": "max"}).first()
    # a new run over the same grid replaces its rows and ends with the same values
    assert rows_of(runs.refresh_warehouse(again, *inputs), cols) == a
    spark.sql("DROP VIEW IF EXISTS refresh_test.weather")


def test_one_country_after_another_keeps_both(spark, root, tmp_path):
    inputs = (tables.read_grid(spark, root), tables.read_shapes(spark, root),
              tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))
    table = SnapshotTable(spark, "countries_test.weather", str(tmp_path / "wh"), tables.read_history(spark, root).limit(0))
    cols = ["date", "type", "location", "sub_location", "crop", "value"]
    alone = [rows_of(regional.regional_weather_metrics(*inputs, countries=[c]).metrics, cols) for c in ("XB", "XA")]
    runs.refresh_warehouse(table, *inputs, countries=["XB"])
    both = runs.refresh_warehouse(table, *inputs, countries=["XA"])
    assert alone[1] and rows_of(both, cols) == sorted(alone[0] + alone[1])
    spark.sql("DROP VIEW IF EXISTS countries_test.weather")


def test_a_table_in_a_folder_streams_like_one_file(spark, root, tmp_path):
    whole = spark.read.parquet(f"{root}/metric_csv.parquet")
    # every export file is cut over several parts
    whole.repartition(3).write.parquet(f"{tmp_path}/metric_csv.parquet")
    os.symlink(os.path.join(root, "metric_history.parquet"), tmp_path / "metric_history.parquet")
    spark.read.parquet(f"{root}/grid_obs.parquet").repartition(2).write.parquet(f"{tmp_path}/grid_obs.parquet")
    cols = ["ts", "date", "type", "location", "sub_location", "sub_sub_location", "crop"]
    keys = lambda df: set(rows_of(df, cols))
    assert keys(stream_jobs.stream_warehouse_upsert(spark, str(tmp_path))) == keys(stream_jobs.stream_warehouse_upsert(spark, root))
    assert stream_jobs.stream_grid_latest(spark, str(tmp_path)).count() == stream_jobs.stream_grid_latest(spark, root).count() > 0


# a batch writes new rows, then a new list, of the grid, the temperature and the rain table
@pytest.mark.parametrize("stop", [6 + 1, 6 + 3])
def test_a_stop_at_any_write_loses_nothing(spark, root, tmp_path, monkeypatch, stop):
    source = tmp_path / "incoming"
    source.mkdir()
    grid = tables.read_grid(spark, root).where("time >= '2023-01-20' AND time < '2023-02-10'")
    for i, half in enumerate(grid.randomSplit([1.0, 1.0], 3)):
        half.coalesce(1).write.parquet(f"{tmp_path}/staged{i}")
        name = next(f for f in os.listdir(tmp_path / f"staged{i}") if f.endswith(".parquet"))
        os.link(tmp_path / f"staged{i}" / name, source / f"{i}.parquet")
    regions = metric_jobs.load_regions(spark, root)
    write, written = DataFrameWriter.parquet, []

    def stopped(self, path, *rest, **options):
        if "/state/" in path:
            if len(written) == stop:
                raise RuntimeError("stopped")
            written.append(path)
        return write(self, path, *rest, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(StreamingQueryException):
        run_grid(spark, str(source), f"{tmp_path}/state", regions)
    monkeypatch.undo()
    canonical, temperature, _ = run_grid(spark, str(source), f"{tmp_path}/state", regions)
    cols = ["variable", "date", "lat", "lon", "value", "issued_at", "file_name"]
    assert rows_of(canonical.read(), cols) == rows_of(observations.land_grid(grid), cols)
    heat = metrics.heat_index(regional.region_stats(grid, regions, None, ["tmax"]))
    days = [*"location sub_location date hi33".split()]
    assert rows_of(temperature.read(), days) == rows_of(heat, days)


@pytest.mark.parametrize("name", ["grid_latest", "precip_metrics", "temperature_metrics", "warehouse_upsert"])
def test_a_backlog_of_files_is_one_batch(spark, root, tmp_path, monkeypatch, name):
    for table in ("shape_files", "crop_regions", "metric_history"):
        os.symlink(os.path.join(root, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    grid = tables.read_grid(spark, root).where("time >= '2023-01-20' AND time < '2023-02-10'")
    grid.repartition(4).write.parquet(f"{tmp_path}/grid_obs.parquet")
    spark.read.parquet(f"{root}/metric_csv.parquet").repartition(4).write.parquet(f"{tmp_path}/metric_csv.parquet")
    batches = []

    def counted(module, function):
        make = getattr(module, function)

        def made(*arguments):
            apply = make(*arguments)
            return lambda batch, number: (batches.append(number), apply(batch, number))[1]

        monkeypatch.setattr(module, function, made)

    counted(grid_stream, "apply_grid_batch")
    counted(warehouse_stream, "apply_export_batch")
    result = getattr(stream_jobs, f"stream_{name}")(spark, str(tmp_path))
    assert batches == [0] and not result.isEmpty()
    if name == "grid_latest":
        cols = ["variable", "date", "lat", "lon", "value", "issued_at", "file_name"]
        assert rows_of(result, cols) == rows_of(observations.land_grid(grid), cols)


def test_a_part_is_written_by_few_tasks(spark, root, tmp_path):
    grid = tables.read_grid(spark, root).where("time >= '2023-01-20' AND time < '2023-02-10'")
    grid_stream.CanonicalTable(spark, str(tmp_path / "table")).upsert(grid)
    folders = list((tmp_path / "table" / "rows").glob("load=*/variable=*/year=*/month=*"))
    assert len(folders) == 6 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)


@pytest.mark.parametrize("name, variables", [("precip", ["precip"]), ("temperature", ["tmax", "tmin"])])
def test_metric_streams_land_what_their_regions_read(spark, root, tmp_path, monkeypatch, name, variables):
    for table in ("shape_files", "crop_regions"):
        os.symlink(os.path.join(root, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    grid = tables.read_grid(spark, root).where("time >= '2023-01-20' AND time < '2023-02-10'")
    # the same weather on the other side of the equator, where no region lies
    far = grid.withColumn("lat", -grid.lat)
    # the first file has no cell of a region
    monkeypatch.setattr(stream_jobs, "BATCH_BYTES", 1)
    (tmp_path / "grid_obs.parquet").mkdir()
    for i, part in enumerate([far, grid.where("time < '2023-02-01'"), far, grid.where("time >= '2023-02-01'")]):
        part.coalesce(1).write.parquet(f"{tmp_path}/staged{i}")
        file = next(f for f in os.listdir(tmp_path / f"staged{i}") if f.endswith(".parquet"))
        os.link(tmp_path / f"staged{i}" / file, tmp_path / "grid_obs.parquet" / f"{i}.parquet")
        os.utime(tmp_path / "grid_obs.parquet" / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    canonical, temperature, precip = stream_jobs._run_grid(spark, str(tmp_path), name == "temperature", name == "precip")
    regions = metric_jobs.load_regions(spark, root)
    cols = ["variable", "date", "lat", "lon", "value", "issued_at", "file_name"]
    want = regions.cells_of(observations.land_grid(grid, variables).drop("lat_bin", "lon_bin"))
    assert rows_of(canonical.read(), cols) == rows_of(want, cols)
    stats = regional.region_stats(grid, regions, None, variables)
    table, metric = (precip, metrics.dry_spell_risk) if name == "precip" else (temperature, metrics.heat_index)
    expected = metric(stats)
    assert rows_of(table.read(), expected.columns[:3]) == rows_of(expected, expected.columns[:3])


@pytest.mark.parametrize("name, variables", [("precip", ["precip"]), ("temperature", ["tmax", "tmin"])])
def test_metric_streams_filter_rows_while_reading_files(spark, root, monkeypatch, name, variables):
    batches = []
    monkeypatch.setattr(grid_stream, "apply_grid_batch", lambda *_: lambda batch, _: batches.append(batch.count()))
    stream_jobs._run_grid(spark, root, name == "temperature", name == "precip")
    grid = tables.read_grid(spark, root)
    near = grid.where(grid.variable.isin(variables)).where(metric_jobs.load_regions(spark, root).scan_filter())
    assert batches == [near.count()] and 0 < batches[0] < grid.count()


def test_lists_of_parts_need_no_python_worker(spark, tmp_path):
    table = grid_stream.RegionDayTable(spark, str(tmp_path / "table"), grid_stream.PRECIP_SCHEMA)
    few = table._few(table.part, [(2023, 1, "a"), (2023, 2, "b")])
    assert [tuple(row) for row in few.collect()] == [(2023, 1, "a"), (2023, 2, "b")] and few.schema == table.part
    for rows in (few, table.read()):
        assert "LocalTableScan" in rows._jdf.queryExecution().executedPlan().toString()
    assert table.read().count() == 0 and table.read().schema == table.schema
