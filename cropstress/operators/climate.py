"""Summaries of regional series: stress episodes, monthly anomalies, degree days, whole
growing seasons, and values that later grid files restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropstress.operators.metrics import REGION, STRESS, in_season


def stress_episodes(shares: DataFrame, level: float = 0.25) -> DataFrame:
    """Longest runs of consecutive days on which a region's share of one stress is above
    ``level``, from rows (region, date, one column per share).

    A lower or null share and a day without a row end an episode.
    """
    long = shares.unpivot([*REGION, "date"], STRESS, "type", "value").where(F.col("value") > level)
    place = F.row_number().over(Window.partitionBy(*REGION, "type").orderBy("date"))
    day = F.unix_date("date")
    # of equal shares the earliest day has the greatest negated number
    peak = F.max(F.struct("value", (-day).alias("day")))
    return (
        long.withColumn("_run", day - place)
        .groupBy(*REGION, F.upper("type").alias("type"), "_run")
        .agg(
            F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("days"),
            peak.alias("_peak"), F.sum("value").alias("total_value"),
        )
        .select(
            *REGION, "type", "first_day", "last_day", "days", F.col("_peak.value").alias("peak_value"),
            F.date_from_unix_date(-F.col("_peak.day")).alias("peak_day"), "total_value",
        )
    )


def monthly_anomalies(long: DataFrame, year: int, baseline) -> DataFrame:
    """Each region's and metric's monthly means of ``year`` against the mean of the same
    month in the ``baseline`` years, every year with rows weighing the same."""
    months = long.groupBy(*REGION, "type", F.year("date").alias("_year"), F.month("date").alias("month")).agg(
        F.avg("value").alias("_value"))
    earlier = F.col("_year").isin(list(baseline))
    return (
        months.groupBy(*REGION, "type", "month")
        .agg(
            F.count_if(F.col("_year") == year).alias("_present"),
            F.max(F.when(F.col("_year") == year, F.col("_value"))).alias("month_value"),
            F.avg(F.when(earlier, F.col("_value"))).alias("normal"),
            F.count_if(earlier).alias("n_years"),
        )
        .where("_present > 0").drop("_present")
        .withColumn("anomaly", F.round(F.col("month_value") - F.col("normal"), 6))
    )


def degree_days(means: DataFrame, base: float = 18.0) -> DataFrame:
    """Monthly heating and cooling degree days of each region from daily means (region,
    variable, date, mean_value). A day without both temperatures is left out."""
    mean = lambda variable: F.max(F.when(F.col("variable") == variable, F.col("mean_value")))
    days = means.groupBy(*REGION, "date").agg(((mean("tmax") + mean("tmin")) / 2).alias("_t")).where("_t IS NOT NULL")
    return days.groupBy(*REGION, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.greatest(base - F.col("_t"), F.lit(0.0))).alias("heating"),
        F.sum(F.greatest(F.col("_t") - base, F.lit(0.0))).alias("cooling"),
    )


def season_stress_by_season_year(labelled: DataFrame, seasons: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Every metric over whole growing seasons, per crop region and the year in which the
    season ends. Seasons that do not lie wholly within the years given are left out, and so
    are crops without a season."""
    start, end = F.col("start_month"), F.col("end_month")
    crosses = start > end
    ends_in = F.year("date") + F.when(crosses & (F.month("date") >= start), 1).otherwise(0)
    first_day = F.make_date(F.col("season_year") - F.when(crosses, 1).otherwise(0), start, F.lit(1))
    keys = ["location", "sub_location", "sub_sub_location", "crop", "season_year", "type"]
    return (
        labelled.join(seasons.select("crop", "start_month", "end_month"), "crop")
        .where(in_season(F.month("date")))
        .withColumn("season_year", ends_in)
        .withColumns({"first_day": first_day, "last_day": F.last_day(F.make_date("season_year", end, F.lit(1)))})
        .where((F.year("first_day") >= first_year) & (F.col("season_year") <= last_year))
        .groupBy(*keys, "first_day", "last_day")
        .agg(
            F.count(F.lit(1)).alias("days"), F.avg("value").alias("mean_value"),
            F.max("value").alias("peak_value"), F.count_if(F.col("value") > 0).alias("days_above_zero"),
        )
    )


def restated_metrics(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows (region, date, type) of both tables whose values differ by more than
    ``tolerance``."""
    key = [*REGION, "date", "type"]
    both = old.select(*key, F.col("value").alias("old_value")).join(new.select(*key, F.col("value").alias("new_value")), key)
    return both.where(F.abs(F.col("old_value") - F.col("new_value")) > tolerance)
