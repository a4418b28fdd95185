"""Streams of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, schema: T.StructType, path: str, glob: str | None = None,
                files_per_batch: int = 1, batch_bytes: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving under ``path``, those whose name fits ``glob`` if given.

    A micro-batch takes ``files_per_batch`` files, or with ``batch_bytes``
    as many as have that size together. A job that rewrites what a batch touches works
    through a backlog of many files in far less time by size.
    """
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
