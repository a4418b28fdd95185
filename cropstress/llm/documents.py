"""What the operators share about documents: words, row identity, named expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Texts are told apart by id and text hash, so a repeated or missing id does not
# merge different documents. Rows that share both are one document.
TEXT_HASH = "_text_hash"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of parts) below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_hash(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on id (null matches null) and text hash."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left[TEXT_HASH] == right[TEXT_HASH])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)
