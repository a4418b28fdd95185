"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

Method: a rule lists a host and a path prefix in canonical form. A URL is expanded into the
listed forms that could fit it: its host and every parent domain, with its path cut at the
path lengths that rules have. A blocked Bloom filter of all rules lets only possible hits
through, and an exact hash join removes its false positives. The filter has a fixed size,
so it can be sent to every task however long the list is; only false positives grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64-bit blocks of the filter (8 MB at most) and bits set per rule.
BLOCKS, BITS = 1 << 20, 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key inside its block: BITS groups of six bits of a second hash."""
    second = F.xxhash64(key, F.lit(1))
    word = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.pmod(F.shiftright(second, 6 * i), F.lit(64)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``
    (page_id, url).

    ``rules`` (host, path, verdict) fit a host and its subdomains where the URL's path starts
    with the rule's; of several that fit, the longest host and path together win, then the
    longest host. If a rule is listed twice with both verdicts, block wins. A URL that no
    rule fits gets ``default`` and a null rule; so does a null URL or one without ``://``,
    whose host and path are empty. Repeated rows all come back; other columns are ignored.
    """
    key = F.concat_ws("\n", "host", "path")
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.select(key.alias("key"), "host", "path", "verdict")
    blocks = listed.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))
    # no more numbers than the longest path has characters
    lengths = listed.agg(F.array_sort(F.collect_set(F.length("path")))).first()[0]

    urls = pages.select("url").where("url IS NOT NULL").distinct()
    parts = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    cuts = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length("path"))
    forms = (
        parts.select("url", "path", F.explode(parents).alias("host"))
        .select("url", "host", F.explode(F.transform(cuts, lambda n: F.left(F.col("path"), n))).alias("path"))
        .withColumn("key", key)
    )
    possible = (
        forms.withColumn("block", _block(F.col("key")))
        .join(F.broadcast(blocks), "block")
        .where(F.col("word").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
        .select("url", "key")
    )
    hits = possible.join(listed, "key")
    longest = F.max(F.struct(F.length("key"), F.length("host"), "host", "path", "verdict")).alias("best")
    verdicts = hits.groupBy("url").agg(longest).select("url", F.concat("best.host", "best.path").alias("rule"), "best.verdict")
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id",
        host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
