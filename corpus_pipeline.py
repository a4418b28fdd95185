"""From raw documents to tokens: the corpus pipeline, stage by stage.

Each stage takes (spark, docs, root), where ``docs`` is all that the stage before it kept,
and returns a DataFrame. All but the last return the columns of documents.

Null and empty texts leave at the first stage, as too short. Of rows repeated in full, and of
texts that are nearly equal, one stays. Texts of any length go through whole, a missing id or
source is a value like any other, and an empty table gives an empty result.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cropstress.llm import bpe, line_dedup, quality, source_mix, text_join
from cropstress.llm.documents import read_table
from cropstress.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules."""
    return quality.clean_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove later copies of repeated passages, and documents of which nothing is left."""
    left = line_dedup.without_repeated_lines(docs)
    return left.where("n_removed_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return text_join.one_of_each_class(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents to their sources' target weights, in training order."""
    return source_mix.in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text, and decode it again as a check that readers can make."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mixing", mix_by_source),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each stage's result is written to
    the shared work folder, and the next stage reads it there."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "pipeline", uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
