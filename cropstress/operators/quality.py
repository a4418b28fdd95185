"""Reports on the raw grid: file quality, revisions and year coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.functions.geo import coordinate_bin, normalize_longitude
from cropstress.functions.values import is_missing, nan_to_null
from cropstress.operators.timeseries import day_counts


def grid_quality_report(grid: DataFrame) -> DataFrame:
    """Per (variable, file_name): rows, missing and negative values, distinct cells
    and days, exact repeats, and the issue span.

    Exact repeats are counted by first grouping identical rows, so a null or NaN
    value compares equal to itself. That grouping is spread by file, time and
    integer cell bins, so one large file (a reprocessed year) does not land in a
    single task; the per-file step then combines partial results map-side.
    """
    cols = grid.columns
    binned = grid.withColumns({"lat_bin": coordinate_bin("lat"), "lon_bin": coordinate_bin("lon")})
    binned = binned.repartition("variable", "file_name", "time", "lat_bin", "lon_bin")
    copies = binned.groupBy("lat_bin", "lon_bin", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    v = F.col("value")
    return copies.groupBy("variable", "file_name").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.sum(F.when(is_missing(v), F.col("_copies")).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(~F.isnan(v) & (v < 0), F.col("_copies")).otherwise(0)).cast("long").alias("negative"),
        F.count_distinct(F.col("lat"), normalize_longitude("lon")).cast("long").alias("cells"),
        F.count_distinct(F.to_date("time")).cast("long").alias("days"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
    )


def revision_changes(grid: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per (variable, date): cells with more than one issue, how many changed value
    between the earliest and latest issue, and the largest absolute change.

    Within an issue the value kept is the greatest present one, as landing keeps
    it. Rows are clustered once by (variable, date, integer cell bins); both
    aggregation levels group by keys that start with those, so neither adds an
    exchange. ``partitions`` sets how many partitions the rows are shuffled into; a task
    holds the groups of one in memory.
    """
    rows = grid.select(
        "variable", F.to_date("time").alias("date"), "lat", normalize_longitude("lon").alias("lon"),
        nan_to_null("value").alias("value"), "issued_at",
    )
    rows = rows.withColumns({"lat_bin": coordinate_bin("lat"), "lon_bin": coordinate_bin("lon")})
    cluster = ["variable", "date", "lat_bin", "lon_bin"]
    rows = rows.repartition(partitions, *cluster) if partitions else rows.repartition(*cluster)
    key = [*cluster, "lat", "lon"]
    per_issue = rows.groupBy(*key, "issued_at").agg(F.max("value").alias("value"))
    per_cell = per_issue.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.min_by("value", "issued_at").alias("first_value"),
        F.max_by("value", "issued_at").alias("last_value"),
    )
    a, b = F.col("first_value"), F.col("last_value")
    both = a.isNotNull() & b.isNotNull()
    changed = (a.isNull() != b.isNull()) | (both & (a != b))
    revised = F.col("n_issues") > 1
    return (
        per_cell.groupBy("variable", "date")
        .agg(
            F.count_if(revised).cast("long").alias("revised_cells"),
            F.count_if(revised & changed).cast("long").alias("changed_cells"),
            F.max(F.when(revised & changed & both, F.abs(a - b))).alias("max_abs_change"),
        )
        .where(F.col("revised_cells") > 0)
    )


def year_needs(spark: SparkSession, years, variables=("tmax", "tmin", "precip"),
               lookback_variables=("precip",)) -> DataFrame:
    """The (target_year, variable, year, role) rows a metric run needs."""
    rows = []
    for y in years:
        for v in variables:
            rows.append((y, v, y, "target"))
            if v in lookback_variables:
                rows.append((y, v, y - 1, "lookback"))
    return spark.createDataFrame(
        rows, "target_year INT, variable STRING, year INT, role STRING"
    )


def lookback_scan(grid: DataFrame, needs: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Per needed (target_year, variable, year): distinct days present in the grid,
    whether any are, and whether the year is complete.

    ``years``, the first and last calendar year needed, become a time filter that
    reaches the Parquet scan, so only those years are read.
    """
    if years is not None:
        first, last = years
        grid = grid.where(
            (F.col("time") >= F.lit(f"{first}-01-01 00:00:00").cast("timestamp_ntz"))
            & (F.col("time") < F.lit(f"{last + 1}-01-01 00:00:00").cast("timestamp_ntz"))
        )
    dated = grid.select("variable", F.year("time").alias("year"), F.to_date("time").alias("date"))
    needed = dated.join(needs.select("variable", "year").distinct(), ["variable", "year"], "left_semi")
    present = day_counts(needed, ["variable", "year"])
    days_in_year = F.when(
        ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0), 366
    ).otherwise(365)
    return (
        needs.join(present, ["variable", "year"], "left")
        .select(
            "target_year", "variable", "year", "role",
            F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"),
        )
        .withColumn("present", F.col("days") > 0)
        .withColumn("complete", F.col("days") == days_in_year)
    )
