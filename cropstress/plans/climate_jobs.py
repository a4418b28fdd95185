"""Queries over several years of regional metrics, one function per query.

Each takes a session and the folder of input tables. All years are computed in one pass
over the grid, so rain windows and episodes run on across the new year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.operators import area, catalog, climate, extremes, metrics, observations, outlook
from cropstress.plans import custom_metrics, regional
from cropstress.plans.metric_jobs import COUNTRIES, RUN_TS, YEAR, load_regions
from cropstress.sources import tables

FIRST_YEAR, LAST_YEAR = 2020, 2023
KNOWN_AT = "2023-02-01 00:00:00"


def _stats(spark: SparkSession, root: str, variables=regional.VARIABLES, known_at: str | None = None,
           regions: regional.RegionSet | None = None) -> DataFrame:
    """Daily statistics of every region from FIRST_YEAR to LAST_YEAR, from the grid rows
    issued up to ``known_at``."""
    first = dt.date(FIRST_YEAR, 1, 1)
    lookback = first - dt.timedelta(days=metrics.DEFAULT_RULES.lookback_days)
    time = F.col("time")
    grid = tables.read_grid(spark, root).where(
        (time >= observations.ntz(lookback)) & (time < observations.ntz(dt.date(LAST_YEAR + 1, 1, 1))))
    if known_at is not None:
        grid = grid.where(F.col("issued_at") <= observations.ntz(known_at))
    stats = regional.region_stats(grid, regions or load_regions(spark, root), None, variables)
    return stats.where(F.col("date") >= F.lit(first))


def stress_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every heat, frost, dry-spell and flood episode of a region, with dates and severity."""
    return climate.stress_episodes(metrics.stress_share_observed(_stats(spark, root)))


def monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How far each month of the target year departs from the same month of earlier years."""
    return climate.monthly_anomalies(metrics.stack_metrics(_stats(spark, root)), YEAR, range(FIRST_YEAR, YEAR))


def degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Monthly heating and cooling degree days of each region."""
    return climate.degree_days(metrics.daily_mean_skip_missing(_stats(spark, root, ["tmax", "tmin"])))


def season_stress_by_season_year(spark: SparkSession, root: str) -> DataFrame:
    """Every metric over whole growing seasons, across the new year where a season does."""
    seasons = tables.read_crop_seasons(spark, root)
    crops = catalog.crop_region_catalog(tables.read_crop_regions(spark, root), seasons, COUNTRIES)
    long = metrics.stack_metrics(metrics.fail_on_gaps(_stats(spark, root)))
    labelled = metrics.label_metrics(long, crops, regional.run_stamp(RUN_TS))
    return climate.season_stress_by_season_year(labelled, seasons, FIRST_YEAR, LAST_YEAR)


def restated_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Regional metrics that grid files issued after KNOWN_AT changed."""
    regions = load_regions(spark, root)
    old, new = (metrics.stack_metrics(_stats(spark, root, known_at=at, regions=regions)) for at in (KNOWN_AT, None))
    return climate.restated_metrics(old, new)


def custom_stress_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Warm nights, mild days and wet spells of each crop region, as user-defined metrics."""
    return custom_metrics.custom_stress_metrics(
        tables.read_grid(spark, root), tables.read_shapes(spark, root), tables.read_crop_regions(spark, root),
        year=YEAR, run_ts=RUN_TS, countries=COUNTRIES)


def extreme_weather_events(spark: SparkSession, root: str) -> DataFrame:
    """Every heatwave and flood of the whole grid as one event over cells and days."""
    landed = observations.land_grid(tables.read_grid(spark, root), ["tmax", "precip"])
    return extremes.extreme_weather_events(metrics.cell_readings(landed, variables=["tmax", "precip"]))


def area_weighted_metrics(spark: SparkSession, root: str, year: int = YEAR, spacing: float = 0.5) -> DataFrame:
    """Daily metrics of each region by true area, for a grid of any ``spacing`` in degrees."""
    regions, totals = regional.build_weighted_regions(
        tables.read_shapes(spark, root), tables.read_crop_regions(spark, root), COUNTRIES, spacing)
    cells = regional.region_cells(tables.read_grid(spark, root), regions, year)
    return area.area_weighted_metrics(cells, regions.masks_for_join(), totals)


def temperature_outlook(spark: SparkSession, root: str, year: int = YEAR, lead: int = 7) -> DataFrame:
    """Each region's daily temperatures as forecast ``lead`` days before, next to the actual ones."""
    stats = regional.region_stats(tables.read_grid(spark, root), load_regions(spark, root), None, ["tmax", "tmin"])
    return outlook.temperature_outlook(metrics.daily_mean_skip_missing(stats), year, lead)
