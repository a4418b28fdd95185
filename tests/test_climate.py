"""Summaries over several years and user-defined metrics, on rows small enough to work out
by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropstress.operators import climate
from cropstress.operators.metrics import STRESS
from cropstress.plans import custom_metrics, metric_jobs
from cropstress.plans.custom_metrics import StressMetric
from cropstress.sources import tables

D = dt.date


def long_rows(spark, rows):
    return spark.createDataFrame([("XA", "r", *r) for r in rows], "location string, sub_location string, date date, type string, value double")


def test_episodes_end_at_gaps_and_low_days_but_not_at_the_new_year(spark):
    days = [(D(2020, 12, 31), 0.5), (D(2021, 1, 1), 0.9), (D(2021, 1, 2), 0.9), (D(2021, 1, 3), 0.25),
            (D(2021, 1, 4), 0.3), (D(2021, 1, 6), 0.4), (D(2021, 1, 7), None)]
    schema = "location string, sub_location string, date date, hi33 double"
    shares = spark.createDataFrame([("XA", "r", *d) for d in days], schema)
    shares = shares.withColumns({s: F.lit(None).cast("double") for s in STRESS if s != "hi33"})
    got = sorted(tuple(r)[2:] for r in climate.stress_episodes(shares).collect())
    assert got == [
        ("HI33", D(2020, 12, 31), D(2021, 1, 2), 3, 0.9, D(2021, 1, 1), pytest.approx(2.3)),
        ("HI33", D(2021, 1, 4), D(2021, 1, 4), 1, 0.3, D(2021, 1, 4), 0.3),
        ("HI33", D(2021, 1, 6), D(2021, 1, 6), 1, 0.4, D(2021, 1, 6), 0.4),
    ]


def test_anomalies_weigh_years_alike(spark):
    rows = [(D(2021, 5, 1), "TMAX", 10.0), (D(2021, 5, 2), "TMAX", 20.0), (D(2022, 5, 1), "TMAX", 5.0),
            (D(2023, 5, 1), "TMAX", 12.0), (D(2023, 6, 1), "TMAX", 1.0), (D(2022, 7, 1), "TMAX", 1.0)]
    got = sorted(tuple(r)[2:] for r in climate.monthly_anomalies(long_rows(spark, rows), 2023, [2021, 2022]).collect())
    assert got == [("TMAX", 5, 12.0, 10.0, 2, 2.0), ("TMAX", 6, 1.0, None, 0, None)]


def test_degree_days_skip_days_without_both_temperatures(spark):
    rows = [("tmax", D(2020, 1, 1), 20.0), ("tmin", D(2020, 1, 1), 10.0), ("tmax", D(2020, 1, 2), 30.0),
            ("tmin", D(2020, 1, 2), 20.0), ("tmax", D(2020, 1, 3), 30.0), ("tmin", D(2020, 1, 3), None)]
    means = spark.createDataFrame([("XA", "r", *r) for r in rows], "location string, sub_location string, variable string, date date, mean_value double")
    assert [tuple(r)[2:] for r in climate.degree_days(means).collect()] == [(2020, 1, 2, 3.0, 7.0)]


def test_a_season_across_the_new_year_is_one_row(spark):
    rows = [(D(2020, 4, 1), "HI33", 9.0), (D(2020, 11, 1), "HI33", 0.5), (D(2021, 4, 30), "HI33", 0.0),
            (D(2021, 5, 1), "HI33", 9.0), (D(2021, 11, 1), "HI33", 9.0)]
    labelled = long_rows(spark, rows).withColumns({"sub_sub_location": F.lit(""), "crop": F.lit("wheat")})
    seasons = spark.createDataFrame([("wheat", 11, 4)], "crop string, start_month int, end_month int")
    got = climate.season_stress_by_season_year(labelled, seasons, 2020, 2021).collect()
    # the seasons of 2020 and 2022 reach out of the years given
    assert [tuple(r)[4:] for r in got] == [(2021, "HI33", D(2020, 11, 1), D(2021, 4, 30), 2, 0.25, 0.5, 1)]


def test_restated_metrics_are_in_both_tables_and_differ(spark):
    old = long_rows(spark, [(D(2020, 1, 1), "TMAX", 1.0), (D(2020, 1, 2), "TMAX", 1.0)])
    new = long_rows(spark, [(D(2020, 1, 1), "TMAX", 2.0), (D(2020, 1, 2), "TMAX", 1.0000001), (D(2020, 1, 3), "TMAX", 5.0)])
    assert [tuple(r)[2:] for r in climate.restated_metrics(old, new).collect()] == [(D(2020, 1, 1), "TMAX", 1.0, 2.0)]


def test_a_condition_above_33_degrees_gives_the_heat_share(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    wanted = [StressMetric("MINE", "tmax", 1, lambda t: t > 33), StressMetric("RAIN", "precip", 10, lambda t: t > 100)]
    got = custom_metrics.custom_stress_metrics(
        tables.read_grid(spark, root), tables.read_shapes(spark, root), tables.read_crop_regions(spark, root), wanted,
        run_ts=metric_jobs.RUN_TS)
    built_in = metric_jobs.metric_run(spark, root).metrics.where("type IN ('HI33', 'PG100')").replace({"HI33": "MINE", "PG100": "RAIN"}, subset="type")
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, built_in.collect())) and {r[2] for r in rows} == {"MINE", "RAIN"}


@pytest.mark.parametrize("wanted", [
    [StressMetric("A", "wind", 1, lambda t: t > 1)],
    [StressMetric("A", "tmax", 1, lambda t: t > 1), StressMetric("A", "tmin", 1, lambda t: t > 1)],
])
def test_wrong_definitions_are_rejected_before_any_work(wanted):
    with pytest.raises(ValueError):
        custom_metrics.custom_stress_metrics(None, None, None, wanted)
