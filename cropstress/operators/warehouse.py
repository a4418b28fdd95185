"""Operators on the metric warehouse: cleanup, consolidation, export order, reports.

Per-key choices are written as an aggregation plus an equi-join on the unique
``id`` rather than a window over the business key: the aggregation combines
map-side, so a key holding a large share of the rows never lands whole in one
task, and the join key ``id`` spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.operators.metrics import in_season
from cropstress.schemas import BUSINESS_KEY, METRIC_COLUMNS


def forward_dated(date_col="date", ts_col="ts") -> F.Column:
    """The row's date, taken as midnight, lies after the stamp of the run that
    wrote it; a row dated on its own run day is not forward-dated."""
    return F.col(date_col).cast("timestamp_ntz") > F.col(ts_col)


def latest_ids(history: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Highest id per business key (nulls equal), with the key's row count."""
    return history.groupBy(*key).agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n_rows"))


def keep_latest(history: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Rows that survive the cleanup: the highest id of each business key, and
    every forward-dated row. Columns unchanged; idempotent."""
    winners = latest_ids(history, key).select("id", F.lit(True).alias("_latest"))
    return (
        history.join(winners, "id", "left")
        .where(F.col("_latest").isNotNull() | forward_dated())
        .select(*history.columns)
    )


def current_metric_value(history: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Per business key: id, ts and value of the highest id, and how many rows
    compete for the key."""
    winners = latest_ids(history, key)
    return winners.join(history.select("id", "ts", "value"), "id", "inner").select(
        *key, "id", "ts", "value", F.col("n_rows").cast("long")
    )


def history_key_conflicts(history: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Business keys stored more than once, with how their values and stamps differ."""
    return (
        history.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(forward_dated()).alias("forward_rows"),
        )
        .where(F.col("n_rows") > 1)
        .select(*key, *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_values")],
                "min_value", "max_value", "first_ts", "last_ts", F.col("forward_rows").cast("long"))
    )


def forward_dated_rows(history: DataFrame) -> DataFrame:
    """Rows dated after the run that wrote them."""
    return history.where(forward_dated())


def in_season_metrics(history: DataFrame, seasons: DataFrame) -> DataFrame:
    """Rows whose date's month lies in their crop's growing season; a season whose
    start month exceeds its end month wraps the new year."""
    inside = in_season(F.month("date"))
    return (
        history.join(seasons.select("crop", "start_month", "end_month"), "crop", "inner")
        .where(inside)
        .select(*history.columns)
    )


def truncate_to_second(col) -> F.Column:
    """A TIMESTAMP_NTZ with any fraction of a second dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19).cast("timestamp_ntz")


def export_projection(history: DataFrame) -> DataFrame:
    """The eight export columns in order, the stamp cut to whole seconds."""
    return history.select(
        truncate_to_second("ts").alias("ts"), *[c for c in METRIC_COLUMNS if c != "ts"]
    )


def consolidate_duplicates(rows: DataFrame) -> DataFrame:
    """Mean value per run stamp and business key; rows with a null in any of
    them are dropped, empty strings kept."""
    keys = ["ts", *BUSINESS_KEY]
    return (
        rows.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.avg("value").alias("value"))
        .select(*METRIC_COLUMNS)
    )


EXPORT_ORDER = ["ts", *BUSINESS_KEY]


def warehouse_audit(expected: DataFrame, stored: DataFrame, key=BUSINESS_KEY, tolerance: float = 1e-6) -> DataFrame:
    """Business keys on which the ``expected`` rows and the ``stored`` ones (with id and ts)
    disagree: ``missing`` from the warehouse, ``unexpected`` there, or ``different`` by more
    than ``tolerance`` or in being null. A null label equals only a null."""
    mine = expected.select(*key, F.struct("value").alias("expected"), F.lit(None).cast("struct<value:double,id:bigint,ts:timestamp_ntz>").alias("stored"))
    theirs = stored.select(*key, F.lit(None).cast("struct<value:double>").alias("expected"), F.struct("value", "id", "ts").alias("stored"))
    both = mine.union(theirs).groupBy(*key).agg(F.max("expected").alias("expected"), F.max("stored").alias("stored"))
    a, b = F.col("expected.value"), F.col("stored.value")
    differs = (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tolerance, F.lit(False))
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").when(differs, "different")
    )
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        *key, "status", a.alias("expected_value"), b.alias("stored_value"), "stored.id", "stored.ts")
