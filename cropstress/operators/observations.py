"""From raw grid rows to canonical observations.

``land_grid`` is the one large shuffle of the metric jobs: it clusters rows by
(variable, cell) and keeps the latest issue per day. Later per-cell windows reuse
that clustering, so precipitation windows add no second exchange. Time and cell
filters given to it run before the shuffle; the time filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropstress.functions.geo import coordinate_bin, normalize_longitude
from cropstress.functions.values import clamp_non_negative, missing_as_zero, nan_to_null
from cropstress.sources.tables import require_columns

VARIABLES = ("tmax", "tmin", "precip")
# Shuffle key of the per-cell work: integer bins, see ``coordinate_bin``.
CELL_CLUSTER = ["variable", "lat_bin", "lon_bin"]
# Full per-cell key: the bins lead so windows reuse the cluster shuffle.
CELL_KEY = ["variable", "lat_bin", "lon_bin", "lat", "lon"]


def ntz(value) -> F.Column:
    """A TIMESTAMP_NTZ literal from a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def canonical_observations(grid: DataFrame) -> DataFrame:
    """One observation row per raw row, no revision chosen.

    variable as stored, date the calendar day of time, lat and lon as stored,
    NaN read as null.
    """
    require_columns(grid, ["variable", "time", "lat", "lon", "value"], "grid")
    return grid.select(
        F.col("variable"),
        F.to_date("time").alias("date"),
        F.col("lat"),
        F.col("lon"),
        nan_to_null("value").alias("value"),
    )


def longitude_table(grid: DataFrame) -> DataFrame:
    """Distinct stored longitudes with their wrapped value."""
    return (
        grid.select("lon").where(F.col("lon").isNotNull()).distinct()
        .select("lon", normalize_longitude("lon").alias("lon_norm"))
    )


def restrict_grid(grid: DataFrame, variables=None, start=None, end=None) -> DataFrame:
    """Keep the raw rows of ``variables`` whose day lies in [start, end].

    Written against the stored ``time`` column so Parquet can skip row groups.
    """
    g = grid
    if variables is not None:
        g = g.where(F.col("variable").isin(list(variables)))
    if start is not None:
        g = g.where(F.col("time") >= ntz(start))
    if end is not None:
        g = g.where(F.col("time") < ntz(end + dt.timedelta(days=1)))
    return g


def land_grid(
    grid: DataFrame,
    variables=None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    cells_of: Callable[[DataFrame], DataFrame] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Canonical observations: one row per (variable, date, lat, lon).

    lon is wrapped into [-180, 180). The row kept has the latest ``issued_at``;
    among rows of one issue the greatest value wins and missing values lose, then
    the greatest file name. NaN becomes null. Exact repeats count once.

    ``partitions`` sets how many partitions the rows are shuffled into.
    ``variables``, ``start``/``end`` and ``cells_of`` (which takes rows with wrapped
    longitudes and returns those of the cells wanted, with their lattice indices as bins)
    cut the input before the shuffle. The output is hash-clustered by (variable, lat_bin, lon_bin) and
    sorted by cell and ``day`` (days since 1970-01-01), which per-cell windows
    reuse without another exchange or sort.
    """
    require_columns(grid, ["variable", "time", "lat", "lon", "value", "issued_at"], "grid")
    g = restrict_grid(grid, variables, start, end)
    rows = g.select(
        F.col("variable"),
        F.unix_date(F.to_date("time")).alias("day"),
        F.to_date("time").alias("date"),
        F.col("lat"),
        normalize_longitude("lon").alias("lon"),
        nan_to_null("value").alias("value"),
        F.col("issued_at"),
        (F.col("file_name") if "file_name" in g.columns else F.lit(None).cast("string")).alias("file_name"),
    )
    if cells_of is not None:
        rows = cells_of(rows)
    rows = with_cell_bins(rows)
    rows = rows.repartition(partitions, *CELL_CLUSTER) if partitions else rows.repartition(*CELL_CLUSTER)
    order = Window.partitionBy(*CELL_KEY, "day").orderBy(
        F.col("issued_at").desc_nulls_last(),
        F.col("value").isNotNull().desc(),
        F.col("value").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
    )
    return (
        rows.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_cell_bins(rows: DataFrame) -> DataFrame:
    """Add the integer cell bins ``lat_bin`` and ``lon_bin`` unless present."""
    if "lat_bin" in rows.columns:
        return rows
    return rows.withColumns({"lat_bin": coordinate_bin("lat"), "lon_bin": coordinate_bin("lon")})


def fill_missing(observations: DataFrame) -> DataFrame:
    """Every missing value (null or NaN) read as 0, for every variable."""
    return observations.select(
        "variable", "date", "lat", "lon", missing_as_zero("value").alias("value")
    )


def clamp_precip(observations: DataFrame) -> DataFrame:
    """Precipitation rows with missing read as 0 and negatives raised to 0."""
    return observations.where(F.col("variable") == "precip").select(
        "date", "lat", "lon", clamp_non_negative(missing_as_zero("value")).alias("value")
    )
