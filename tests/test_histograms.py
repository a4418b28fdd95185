"""Shares read from histograms equal those counted on the grid, and jobs leave no work files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cropstress.operators import histograms, metrics
from cropstress.plans import metric_jobs, regional, runs
from cropstress.session import materialize, scratch_path, work_files_removed
from cropstress.sources import tables
from cropstress.sources.warehouse import SnapshotTable


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_any_threshold_on_an_edge(spark, root):
    regions = metric_jobs.load_regions(spark, root)
    grid = tables.read_grid(spark, root).where("time < '2020-03-01'")
    cells = materialize(regional.region_cells(grid, regions, None), "cells")
    halves = [histograms.region_histograms(cells.where(c), regions.masks) for c in ("lat >= 40", "lat < 40")]
    stored = materialize(histograms.merged(halves[0].union(halves[1])), "histograms")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    for variable, threshold in [("tmax", 3.0), ("tmin", -2.0), ("precip", 0.0), ("precip", 1000.0)]:
        want = metrics.exceedance_ratio(cells, regions.masks, regions.counts, variable, threshold)
        assert rows(histograms.share_above(stored, regions.counts, variable, threshold)) == rows(want)
    flood = histograms.share_above(stored, regions.counts, "precip_flood", 20.0)
    wet = metrics.region_day_stats(cells, regions.masks, regions.counts, extra={"wet": F.col("sum_flood") > 20}).where("k_wet > 0")
    assert rows(flood.where("ratio > 0")) == rows(wet.select(*metrics.REGION, "date", metrics.share("k_wet")))
    with pytest.raises(ValueError, match="not a multiple"):
        histograms.share_above(stored, regions.counts, "tmax", 30.5)


def test_jobs_remove_their_work_files(spark, root, tmp_path):
    folder = scratch_path(spark, "tables").removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    inputs = (tables.read_grid(spark, root), tables.read_shapes(spark, root),
              tables.read_crop_regions(spark, root), tables.read_crop_seasons(spark, root))
    table = SnapshotTable(spark, "tidy_test.weather", str(tmp_path / "wh"), tables.read_history(spark, root))
    after = runs.refresh_warehouse(table, *inputs)
    assert set(os.listdir(folder)) == before and after.count() > 0
    with pytest.raises(RuntimeError), work_files_removed(spark):
        materialize(spark.range(3), "kept")
        raise RuntimeError("the job fails")
    assert set(os.listdir(folder)) == before
