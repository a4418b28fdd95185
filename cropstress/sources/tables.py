"""Readers for the input tables, each with its declared schema.

Every reader checks the stored columns before any work: a file lacking a required
column fails the job up front instead of silently reading nulls. Only the footer
schema is consulted, so the check costs no data scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress import schemas

# Columns without which a table cannot be used at all.
REQUIRED = {
    "grid_obs": ["variable", "time", "lat", "lon", "value", "issued_at"],
    "shape_files": ["file_name", "country", "body"],
    "crop_regions": ["location", "crop", "sub_location", "sub_sub_location"],
    "crop_seasons": ["crop", "start_month", "end_month"],
    "metric_history": ["id", "ts", "date", "type", "location", "sub_location",
                       "sub_sub_location", "crop", "value"],
    "metric_csv": ["file_name", "line_no", "line"],
}


class MissingColumnsError(ValueError):
    """Input lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail when ``df`` lacks any of ``columns``; return ``df`` unchanged otherwise."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema, what: str = "input", required: Iterable[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema`` by name and type.

    Columns named in ``required`` (default: all of the schema) must be present;
    optional ones that are absent come back as typed nulls.
    """
    required = [f.name for f in schema.fields] if required is None else list(required)
    require_columns(df, required, what)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    ``required`` overrides the table's default list of mandatory columns.
    """
    raw = spark.read.parquet(table_path(root, name))
    need = REQUIRED[name] if required is None else list(required)
    return conform(raw, schemas.TABLE_SCHEMAS[name], name, need)


def read_grid(spark: SparkSession, root: str, required: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, root, "grid_obs", required)


def read_shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shape_files")


def read_crop_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crop_regions")


def read_crop_seasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crop_seasons")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_history")


def read_metric_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_csv")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when its scan
    yields fewer partitions, before CPU-heavy per-row work such as parsing.

    A large input already has enough splits and is left alone, so this never adds
    a shuffle where the scan is parallel.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
