"""Per-cell rolling windows, daily calendars and series completeness.

Windows partition by the cell key ``land_grid`` leaves (variable, lat_bin, lon_bin,
lat, lon) and order by its integer ``day`` column, a prefix of its sort; Catalyst
then adds neither an exchange nor a sort. Range frames count calendar days, so a missing day
shortens a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropstress.functions.values import precip_reading

def _cell_keys(df: DataFrame) -> list[str]:
    keys = ["variable"] if "variable" in df.columns else []
    if "lat_bin" in df.columns:
        keys += ["lat_bin", "lon_bin"]
    return keys + ["lat", "lon"]


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the date as days since 1970-01-01, unless present."""
    return df if "day" in df.columns else df.withColumn("day", F.unix_date("date"))


def day_window(df: DataFrame, days: int) -> Window:
    """Frame of the ``days`` calendar days ending on the row's ``day``."""
    return Window.partitionBy(*_cell_keys(df)).orderBy("day").rangeBetween(-(days - 1), 0)


def row_window(df: DataFrame, rows: int) -> Window:
    """Frame of the row and the ``rows - 1`` rows before it, gaps ignored."""
    return Window.partitionBy(*_cell_keys(df)).orderBy("day").rowsBetween(-(rows - 1), 0)


def windowed_sum(value_col: str, window: Window, min_rows: int) -> F.Column:
    """Sum over ``window``; null when fewer than ``min_rows`` rows fall in it."""
    return F.when(F.count(value_col).over(window) >= min_rows, F.sum(value_col).over(window))


def precip_cells(observations: DataFrame) -> DataFrame:
    """Precipitation rows read as the windows read them: missing and negative as 0."""
    obs = with_day(observations)
    bins = ["lat_bin", "lon_bin"] if "lat_bin" in obs.columns else []
    return obs.where(F.col("variable") == "precip").select(
        "variable", *bins, "day", "date", "lat", "lon", precip_reading("value").alias("value")
    )


def rolling_sum_days(precip: DataFrame, days: int = 40, min_rows: int = 40) -> DataFrame:
    """Trailing sum over the ``days`` calendar days ending on each row's date."""
    precip = with_day(precip)
    return precip.withColumn("roll_sum", windowed_sum("value", day_window(precip, days), min_rows))


def rolling_sum_rows(precip: DataFrame, rows: int = 40, min_rows: int = 40) -> DataFrame:
    """Trailing sum over the cell's last ``rows`` rows, whatever gaps lie between."""
    precip = with_day(precip)
    return precip.withColumn("roll_sum", windowed_sum("value", row_window(precip, rows), min_rows))


def full_window_sum(value_col: str, df: DataFrame, days: int) -> F.Column:
    """Sum over ``days`` calendar days, null unless every day has a row."""
    return windowed_sum(value_col, day_window(df, days), days)


def rolling_precip_features(precip: DataFrame, windows=(40, 10, 5)) -> DataFrame:
    """Attach ``sum_<N>`` for each N in ``windows``, each needing a full window.

    All frames share one partitioning and ordering, so they are evaluated in a
    single window operator.
    """
    precip = with_day(precip)
    out = precip
    for n in windows:
        out = out.withColumn(f"sum_{n}", full_window_sum("value", precip, n))
    return out


def date_spine_fill(joined: DataFrame, keys=("location", "sub_location", "variable")) -> DataFrame:
    """Every day from each series' first to last date, with the day's row count.

    Counts are aggregated before the calendar is built, so the spine joins a table
    of one row per series and day.
    """
    keys = list(keys)
    counts = joined.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("n_rows"))
    spine = counts.groupBy(*keys).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    ).select(*keys, F.explode(F.sequence("_first", "_last")).alias("date"))
    return spine.join(counts, [*keys, "date"], "left").select(
        *keys, "date", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def day_counts(df: DataFrame, keys: list[str], date: str = "date") -> DataFrame:
    """Per group of ``keys``: the number of distinct ``days``, the ``first`` and the ``last``.

    Days are bits of a bitmap of 4 KB, so a task hands on one bitmap for each group instead
    of every day. A bitmap holds 90 years; groups that span more have several.
    """
    day = F.unix_date(date)
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(day)))
    parts = df.groupBy(*keys, F.bitmap_bucket_number(day).alias("_bucket")).agg(
        bits.alias("_days"), F.min(date).alias("_first"), F.max(date).alias("_last"))
    return parts.groupBy(*keys).agg(F.sum("_days").alias("days"), F.min("_first").alias("first"), F.max("_last").alias("last"))


def series_gap_check(history: DataFrame,
                     series=("ts", "type", "location", "sub_location", "sub_sub_location", "crop")) -> DataFrame:
    """Per series: extreme dates, distinct days, expected days and the gap."""
    series = list(series)
    return (
        day_counts(history, series)
        .select(*series, F.col("first").alias("first_date"), F.col("last").alias("last_date"), "days")
        .withColumn("expected", (F.datediff("last_date", "first_date") + 1).cast("long"))
        .withColumn("missing", F.col("expected") - F.col("days"))
        .withColumn("complete", F.col("missing") == 0)
    )
