"""Near-duplicate texts: Jaccard similarity of word shingles, joined over all documents.

Method: texts with the same set of shingles form one class. Each class has a MinHash
signature; classes that agree on a whole band of it are candidates. A candidate pair's
signatures are compared a few values at a time, and the pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance. Pairs that
survive connect classes into groups, and inside each group the surviving pairs are
verified exactly on their shingle sets.

No pair of documents is ever a row. Large groups are compared block by block
(``near_groups``), which yields each class's number of links and a few links that span
the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.llm.documents import TEXT_HASH, same_document, text_hash
from cropstress.llm.near_groups import pair_units, spanning_links, whole_units
from cropstress.llm.shingles import groups, mix, shingle_sets
from cropstress.operators.graph import components
from cropstress.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# 30 bands of 5 values: a pair at similarity 0.8 misses every band once in 150,000.
BANDS, BAND_VALUES = 30, 5
VALUES = BANDS * BAND_VALUES

# Signature values compared between two looks at the posterior, and the probability of
# reaching the threshold below which a pair is dropped.
STEP = 30
TOLERANCE = 1e-6

# Size of a block in rows and, for exact verification, in shingles.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000

_SIGNS = "doc_id long, _text_hash long, set_a long, set_b long, shingles long, signature binary, bands array<long>"


@cache
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
    return seeds[:VALUES] | np.uint64(1), seeds[VALUES:]


def _signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (texts x VALUES) of texts that all have shingles."""
    out = np.empty((len(starts) - 1, VALUES), np.uint32)
    a = 0
    while a < len(out):  # some texts at a time, so that their shingles stay in the CPU's cache
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + 16384, side="right")) - 1)
        part, at = flat[starts[a] : starts[b]], starts[a:b] - starts[a]
        for k, (factor, shift) in enumerate(zip(*_multipliers())):
            out[a:b, k] = np.minimum.reduceat((part * factor + shift) >> np.uint64(32), at)
        a = b
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches):
        flat, starts = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        rows = batch.select(["doc_id", TEXT_HASH]).take(pa.array(full))
        if not len(full):
            continue
        at = np.append(starts[full], starts[-1])
        values = _signatures(flat, at)
        bands = np.zeros((len(full), BANDS), np.uint64)
        for k in range(BAND_VALUES):
            bands = mix(bands + values[:, k::BAND_VALUES] + np.uint64(k + 1))
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        # The low halves of the values tell pairs apart as well as the values do.
        low = np.ascontiguousarray(values.astype(np.uint16))
        yield pa.RecordBatch.from_arrays(
            [
                *rows.columns,
                pa.array(np.add.reduceat(flat, at[:-1]).view(np.int64)),
                pa.array(np.add.reduceat(mix(flat), at[:-1]).view(np.int64)),
                pa.array(sizes[full]),
                pa.array([row.tobytes() for row in low], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
            ],
            ["doc_id", TEXT_HASH, "set_a", "set_b", "shingles", "signature", "bands"],
        )


@cache
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number n of values compared, the fewest matches a pair needs to go on.

    With a uniform prior and m matches the similarity S follows Beta(m+1, n-m+1), and
    P(S >= t) equals the probability of at most m successes in n+1 trials at t.
    """
    needed = {}
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def may_reach(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of ``others`` stay candidates for ``signature`` at every look."""
    alive = np.arange(len(others))
    matches = np.zeros(len(others), np.int64)
    for n, needed in least_matches().items():
        matches[alive] += (others[alive, n - STEP : n] == signature[n - STEP : n]).sum(axis=1)
        alive = alive[matches[alive] >= needed]
    out = np.zeros(len(others), bool)
    out[alive] = True
    return out


def _unpack(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), VALUES)


def _candidate_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, starts in whole_units(frames):
        uid, signs, links = frame["uid"].to_numpy(), _unpack(frame["signature"]), []
        for a, b in zip(starts[:-1], starts[1:]):
            part = signs[a:b]
            links += [(uid[a + i], uid[a + j]) for i, j in spanning_links(b - a, lambda i, rows: may_reach(part[i], part[rows]))]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches):
        flat, starts = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        sets = pa.array([flat[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, sets], [*rest.schema.names, "shingle_set"])


def overlaps(sets: list[np.ndarray], others: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The number of common shingles of each set and each other set, 0 for pairs that are
    not ``wanted``: these are never compared."""
    common = np.zeros(wanted.shape, np.float32)
    rows = np.flatnonzero(wanted.any(axis=1))
    if not len(rows):
        return common
    flat = np.concatenate([*sets, *others])
    _, token, seen = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in [*sets, *others]])
    shared = seen[token] > 1
    token, owner = token[shared], owner[shared]
    _, token = np.unique(token, return_inverse=True)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    width = 4096  # shingles compared at a time
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        has = np.zeros((len(sets) + len(others), width), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        right = has[len(sets) :]
        for i in rows:
            pairs = wanted[i]
            common[i, pairs] += right[pairs] @ has[i]
    return common


def _verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per row of a unit the documents it links to there (kind 0), and links that span
    what is connected (kind 1)."""
    for frame, starts in whole_units(frames):
        uid, copies, block = (frame[c].to_numpy() for c in ("uid", "copies", "block"))
        signs, sizes = _unpack(frame["signature"]), frame["shingles"].to_numpy()
        out = []
        for a, b in zip(starts[:-1], starts[1:]):
            own = frame["block_a"].iat[a]
            within = own == frame["block_b"].iat[a]
            rows = a + np.flatnonzero(block[a:b] == own)
            others = rows if within else a + np.flatnonzero(block[a:b] != own)
            if not len(rows) or not len(others):
                continue
            sets = [np.frombuffer(s, np.uint64) for s in frame["shingle_set"].iloc[rows]]
            rest = sets if within else [np.frombuffer(s, np.uint64) for s in frame["shingle_set"].iloc[others]]
            likely = np.array([may_reach(signs[row], signs[others]) for row in rows])
            if within:
                np.fill_diagonal(likely, False)
            common = overlaps(sets, rest, likely)
            near = likely & (common >= THRESHOLD * (sizes[rows][:, None] + sizes[others][None, :] - common) - 1e-6 * common)
            out += zip(uid[rows], near @ copies[others], np.zeros(len(rows), int))
            if not within:
                out += zip(uid[others], near.T @ copies[rows], np.zeros(len(others), int))
                full = np.zeros((len(rows) + len(others),) * 2, bool)
                full[: len(rows), len(rows) :] = near
                near, rows = full | full.T, np.concatenate([rows, others])
            out += [(uid[rows[i]], uid[rows[j]], 1) for i, j in spanning_links(len(rows), lambda i, left: near[i, left])]
        yield pd.DataFrame(out, columns=["uid", "value", "kind"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, text hash, ``n_links`` (other documents at a similarity of at least 0.8),
    ``class_id`` (smallest id of the documents reachable by links, itself included) and
    ``kept`` for every row of ``docs`` (doc_id, text).

    ``kept`` is true for one document of each class: the one with the smallest id, then
    text hash. Repeated rows link with each other. A null, empty or blank text links with
    nothing and is kept; a text of fewer than five words is one shingle. Missing ids count
    as the smallest. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias(TEXT_HASH), "text")
    signed = materialize(rows.mapInArrow(_sign, _SIGNS), "signatures")
    alike = ["set_a", "set_b", "shingles"]
    classes = materialize(
        signed.groupBy(*alike)
        .agg(
            F.min(F.struct("doc_id", TEXT_HASH)).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.min("signature").alias("signature"),
        )
        .select("*", F.monotonically_increasing_id().alias("uid")),
        "classes",
    )
    bands = (
        signed.join(
            classes.select("uid", "first.*", *alike).withColumnRenamed("doc_id", "_doc").withColumnRenamed(TEXT_HASH, "_text"),
            alike,
        )
        .where(F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col(TEXT_HASH) == F.col("_text")))
        .select("uid", F.explode("bands").alias("bucket"))
        .distinct()
    )
    shared = materialize(
        bands.join(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "bucket").select("bucket", "uid"),
        "bands",
    )
    candidates = pair_units(shared.join(classes.select("uid", "signature"), "uid"), BLOCK_ROWS)
    groups = components(candidates.mapInPandas(_candidate_links, "a long, b long"))
    members = materialize(groups.join(classes, "uid"), "candidates")
    texts = rows.join(
        members.select("uid", "first.*").withColumnsRenamed({"doc_id": "_doc", TEXT_HASH: "_text"}),
        F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col(TEXT_HASH) == F.col("_text")),
    ).select("uid", "text")
    sets = (
        texts.mapInArrow(_shingle_rows, "uid long, shingle_set binary")
        .dropDuplicates(["uid"])
        .join(members.select("uid", F.col("root").alias("bucket"), "copies", "signature", "shingles", F.col("shingles").alias("weight")), "uid")
    )
    found = materialize(
        pair_units(sets, BLOCK_ROWS, BLOCK_SHINGLES).mapInPandas(_verified, "uid long, value long, kind int"), "links"
    )
    links = found.where("kind = 0").groupBy("uid").agg(F.sum("value").alias("_links"))
    joined = components(found.where("kind = 1").select(F.col("uid").alias("a"), F.col("value").alias("b")))
    labelled = (
        classes.join(links, "uid", "left")
        .join(joined, "uid", "left")
        .select(*alike, "first", "copies", F.coalesce("root", "uid").alias("root"), F.coalesce("_links", F.lit(0)).alias("_links"))
    )
    lowest = labelled.groupBy("root").agg(F.min("first").alias("_lowest"))
    labelled = labelled.join(lowest, "root").select(
        *alike, "_lowest", (F.col("copies") - 1 + F.col("_links")).alias("n_links")
    )
    linked = signed.select("doc_id", TEXT_HASH, *alike).join(labelled, alike).select(
        "doc_id",
        TEXT_HASH,
        "n_links",
        F.col("_lowest.doc_id").alias("class_id"),
        F.struct("doc_id", TEXT_HASH).eqNullSafe(F.col("_lowest")).alias("kept"),
    )
    alone = rows.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", TEXT_HASH, F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("class_id"), F.lit(True).alias("kept")
    )
    return linked.unionByName(alone)


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class of near duplicates, all columns as they
    were. Blank texts all stay, rows repeated in full count as one document."""
    labels = near_duplicates(docs).where("kept").select("doc_id", TEXT_HASH).distinct()
    keyed = docs.withColumn(TEXT_HASH, text_hash())
    return keyed.join(labels, same_document(keyed, labels), "left_semi").dropDuplicates(["doc_id", TEXT_HASH]).select(*docs.columns)
