"""The operators applied to the whole tables of a folder, one function per query."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.llm import bpe, embedding_links, line_dedup, personal_data, quality, shards, source_mix, text_join, url_rules, warc
from cropstress.llm.documents import TEXT_HASH, read_table
from cropstress.session import scratch_path

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind and the spans themselves."""
    found = personal_data.personal_spans(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(personal_data.BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"),
        *map(count, personal_data.KINDS[len(personal_data.BASE_KINDS):]), F.size("spans").cast("long").alias("n_spans"),
    )


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def near_vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return embedding_links.near_vectors(read_table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the allow and block rules on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the training mix takes, in training order."""
    mixed = source_mix.mix_sources(read_table(spark, root, "documents"))
    # the id spreads the documents without a position over the tasks of the sort
    return mixed.drop(TEXT_HASH).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and return what the archives hold of each page."""
    path = scratch_path(spark, "archives", uuid4().hex)
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.digests(warc.read_archives(spark, path))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and the text that they decode to, as digests."""
    return token_digests(read_table(spark, root, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame) -> DataFrame:
    """doc_id, number of tokens, and SHA-256 digests of ids and decoded text."""
    coded = bpe.encode_and_decode(docs, decoded="text")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judged(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", *measures)


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of near-duplicate documents."""
    return text_join.near_duplicates(read_table(spark, root, "documents")).drop(TEXT_HASH)


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document; shards hold equal numbers of rows."""
    docs = shards.with_digests(read_table(spark, root, "documents")).select("doc_id", "source", "size", "text_crc32")
    return shards.interleaved(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
