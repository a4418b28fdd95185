"""Region shape documents: one JSON array of ``{location, sub_location,
coordinates}`` entries per country, vertices as ``[lat, lon]`` pairs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress import schemas
from cropstress.sources.tables import require_columns


def shape_file_name(location_col) -> F.Column:
    """File name of a country's shape document: ``crop_regions_<country>.json``."""
    return F.concat(F.lit("crop_regions_"), location_col, F.lit(".json"))


def read_shape_folder(spark: SparkSession, folder: str, countries) -> DataFrame:
    """The shape documents of ``countries`` in ``folder``, one row (file_name, country, body)
    per file ``crop_regions_<country>.json``, ready for ``scan_shapes``. Other files are not
    opened. A country without a file fails with the file's name."""
    documents = None
    for country in countries:
        name = f"crop_regions_{country}.json"
        try:
            text = spark.read.text(f"{folder.rstrip('/')}/{name}", wholetext=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"no shape document {name} in {folder}") from error
        row = text.select(F.lit(name).alias("file_name"), F.lit(country).alias("country"), F.col("value").alias("body"))
        documents = row if documents is None else documents.unionByName(row)
    if documents is None:
        raise ValueError("no country selected")
    return documents


def scan_shapes(shape_files: DataFrame) -> DataFrame:
    """One row per entry of every shape document, in file order.

    Columns: file_name, country, ordinal (0-based position), location,
    sub_location (exactly as written, null when absent), coordinates (doubles,
    integers widened, closing vertex kept; null when absent) and n_vertices
    (0 when absent). Other keys are ignored. A body that is not a JSON array of
    objects fails the job with the file's name.
    """
    require_columns(shape_files, ["file_name", "body"], "shape_files")
    country = F.col("country") if "country" in shape_files.columns else F.lit(None).cast("string")
    parsed = F.from_json("body", schemas.SHAPE_ENTRY, {"mode": "PERMISSIVE"})
    is_array = F.col("body").rlike(r"\A\s*\[")
    well_formed = (
        is_array & parsed.isNotNull() & ~F.exists(parsed, lambda e: e.isNull())
    )
    checked = F.when(well_formed, parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed shape document: "), F.col("file_name")))
    )
    return (
        shape_files.select("file_name", country.alias("country"), F.posexplode(checked).alias("ordinal", "entry"))
        .select(
            "file_name",
            "country",
            F.col("ordinal").cast("int").alias("ordinal"),
            F.col("entry.location").alias("location"),
            F.col("entry.sub_location").alias("sub_location"),
            F.col("entry.coordinates").alias("coordinates"),
            F.coalesce(F.size("entry.coordinates"), F.lit(0)).cast("int").alias("n_vertices"),
        )
        .withColumn("n_vertices", F.when(F.col("coordinates").isNull(), 0).otherwise(F.col("n_vertices")))
    )
