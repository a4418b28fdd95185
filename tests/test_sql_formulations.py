"""Every query with a SQL formulation returns the same rows as DuckDB
running that SQL over the same tables (sf0.001 for all, the odd tables for the
ones most exposed to nulls, repeats and repeated keys)."""

from __future__ import annotations

import os

import pytest

import sqlcheck
from cropstress.plans import grid_jobs, metric_jobs, region_jobs, stream_jobs, warehouse_jobs

MODULES = [metric_jobs, grid_jobs, region_jobs, warehouse_jobs, stream_jobs]


def pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr != "BUSINESS_KEY_SQL":
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((mod, name))
    return out


ALL = pairs()
ODD = {"regional_weather_metrics", "grid_landing", "revision_changes", "grid_quality_report", "keep_latest",
       "consolidate_duplicates", "csv_scan", "csv_table_load", "polygon_validation", "catalog_validation",
       "history_key_conflicts", "stream_warehouse_upsert"}


def check(spark, root, mod, name):
    df = getattr(mod, name)(spark, root)
    same, missing, extra, n_actual, n_expected = sqlcheck.diff(df, root, getattr(mod, name.upper() + "_SQL"))
    assert same, f"{name}: columns {df.columns}"
    assert not missing and not extra, f"{name}: {len(missing)} missing, {len(extra)} extra, e.g. {missing[:1]} {extra[:1]}"
    assert n_actual == n_expected


@pytest.mark.parametrize("mod,name", ALL, ids=[n for _, n in ALL])
def test_small_tables(spark, data_dir, mod, name):
    check(spark, os.path.join(data_dir, "sf0.001"), mod, name)


@pytest.mark.parametrize("mod,name", [p for p in ALL if p[1] in ODD], ids=[n for _, n in ALL if n in ODD])
def test_odd_tables(spark, data_dir, mod, name):
    check(spark, os.path.join(data_dir, "odd"), mod, name)
