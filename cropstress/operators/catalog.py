"""Crop catalogue, polygon lookup and the validation reports over both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.operators import spatial
from cropstress.sources.shapes import shape_file_name

DEFAULT_COUNTRIES = ("XA", "XB")
CATALOG_KEY = ["location", "sub_location", "sub_sub_location", "crop"]


def crop_region_catalog(crop_regions: DataFrame, crop_seasons: DataFrame,
                        countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Distinct catalogue rows of the selected countries with each crop's season.

    start_month and end_month are null for a crop without a season; seasons never
    filter rows.
    """
    rows = crop_regions.where(F.col("location").isin(list(countries))).select(*CATALOG_KEY).distinct()
    seasons = crop_seasons.select("crop", "start_month", "end_month")
    return rows.join(seasons, "crop", "left").select(
        *CATALOG_KEY, "start_month", "end_month"
    )


def selected_regions(crop_regions: DataFrame, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return (
        crop_regions.where(F.col("location").isin(list(countries)))
        .select("location", "sub_location").distinct()
    )


def first_matches(entries: DataFrame) -> DataFrame:
    """Per file and exact (location, sub_location): the first entry and its ring."""
    return (
        entries.where(F.col("location").isNotNull() & F.col("sub_location").isNotNull())
        .groupBy("file_name", "location", "sub_location")
        .agg(
            F.min("ordinal").alias("ordinal"),
            F.min_by("coordinates", "ordinal").alias("coordinates"),
            F.min_by("n_vertices", "ordinal").alias("n_vertices"),
        )
    )


def require_shape_documents(shape_files: DataFrame, crop_regions: DataFrame, countries=DEFAULT_COUNTRIES) -> None:
    """Fail when a selected country of the catalogue has no shape document. Checked at
    once, since a lazy check vanishes from plans that do not read its column."""
    wanted = selected_regions(crop_regions, countries).select("location").distinct()
    files = shape_files.select("file_name")
    missing = wanted.join(files, shape_file_name(F.col("location")) == F.col("file_name"), "left_anti")
    first = missing.agg(F.min("location")).first()[0]
    if first is not None:
        raise ValueError(f"no shape document for country {first}")


def polygon_lookup(entries: DataFrame, shape_files: DataFrame, crop_regions: DataFrame,
                   countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Each selected region's first matching ring from its country's document.

    The match is exact on location and sub_location within the file named
    ``crop_regions_<location>.json``. No match or a match without coordinates
    gives an empty ring; ordinal is null without a match. A region whose country
    has no shape document fails the job.
    """
    regions = selected_regions(crop_regions, countries).withColumn(
        "file_name", shape_file_name(F.col("location"))
    )
    require_shape_documents(shape_files, crop_regions, countries)
    matched = first_matches(entries)
    empty_ring = F.array().cast("array<array<double>>")
    return (
        regions.join(matched, ["file_name", "location", "sub_location"], "left")
        .select(
            "location",
            "sub_location",
            F.col("ordinal").cast("int").alias("ordinal"),
            F.coalesce(F.col("coordinates"), empty_ring).alias("coordinates"),
        )
    )


def polygon_validation(entries: DataFrame, step: float = 0.25) -> DataFrame:
    """Per shape entry: closed, foreign, shadowed and untrimmed flags and the
    number of lattice points strictly inside its ring."""
    keys = ["file_name", "ordinal"]
    inside = spatial.points_in_rings(entries, keys, "coordinates", step).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points")
    )
    firsts = first_matches(entries).select(
        "file_name", "location", "sub_location", F.col("ordinal").alias("_first")
    )
    coords = F.col("coordinates")
    n = F.col("n_vertices")
    return (
        entries.join(firsts, ["file_name", "location", "sub_location"], "left")
        .join(inside, keys, "left")
        .select(
            "file_name", "ordinal", "location", "sub_location", "n_vertices",
            F.when(n >= 2, (coords[0][0] == coords[n - 1][0]) & (coords[0][1] == coords[n - 1][1]))
            .otherwise(F.lit(False)).alias("closed"),
            (F.col("location").isNull() | (F.col("location") != F.col("country"))
             | F.col("country").isNull()).alias("foreign"),
            F.coalesce(F.col("_first") < F.col("ordinal"), F.lit(False)).alias("shadowed"),
            F.coalesce(F.col("sub_location").rlike(r"^\s|\s$"), F.lit(False)).alias("untrimmed"),
            F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        )
    )


def catalog_validation(crop_regions: DataFrame, crop_seasons: DataFrame, shape_files: DataFrame,
                       entries: DataFrame, countries=DEFAULT_COUNTRIES,
                       step: float = 0.25) -> DataFrame:
    """Per distinct catalogue row: copies, selection, season and shape status.

    shape_status is the first that applies of no_file, no_entry, no_coordinates,
    no_points, ok.
    """
    key = ["location", "crop", "sub_location", "sub_sub_location"]
    rows = crop_regions.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    seasons = crop_seasons.select("crop").distinct().withColumn("has_season", F.lit(True))
    files = shape_files.select("file_name").distinct().withColumn("_has_file", F.lit(True))
    matched = first_matches(entries)
    inside = spatial.points_in_rings(
        matched.where(F.col("n_vertices") > 0), ["file_name", "location", "sub_location"], "coordinates", step
    ).groupBy("file_name", "location", "sub_location").agg(F.count(F.lit(1)).alias("_n_points"))
    status = (
        F.when(F.col("_has_file").isNull(), "no_file")
        .when(F.col("ordinal").isNull(), "no_entry")
        .when(F.coalesce(F.col("n_vertices"), F.lit(0)) == 0, "no_coordinates")
        .when(F.coalesce(F.col("_n_points"), F.lit(0)) == 0, "no_points")
        .otherwise("ok")
    )
    return (
        rows.withColumn("file_name", shape_file_name(F.col("location")))
        .join(seasons, "crop", "left")
        .join(files, "file_name", "left")
        .join(matched, ["file_name", "location", "sub_location"], "left")
        .join(inside, ["file_name", "location", "sub_location"], "left")
        .select(
            *key,
            F.col("copies").cast("long").alias("copies"),
            F.col("location").isin(list(countries)).alias("selected"),
            F.coalesce(F.col("has_season"), F.lit(False)).alias("has_season"),
            status.alias("shape_status"),
        )
    )
