"""Near-duplicate vectors by spherical-cap filters.

Method: a structured random product code gives each vector a set of filter directions:
the space is rotated, cut into sections, and a direction is one codeword per section.
A vector is list-decoded to every direction whose score lies within a margin of its best
one, that is, to all caps around it of that depth. Near vectors share caps, so the join is
on filters, and every pair that meets is verified in double precision.

Equal vectors count as one until the end. Large caps and large groups are compared in
blocks (``near_groups``); pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.llm.near_groups import pair_units, spanning_links, whole_units
from cropstress.operators.graph import components
from cropstress.session import materialize

THRESHOLD = 0.95

# Independent codes, sections of each, codewords per section, and the margin below a
# vector's best score. Of pairs at exactly 0.95 in 64 dimensions, 99.7% share a filter;
# nearer pairs are missed less.
CODES, SECTIONS, CODEWORDS, MARGIN = 2, 4, 64, 0.05
BLOCK_ROWS = 1024


@cache
def product_code(dimensions: int, code: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and the unit codewords of every section of the rotated space."""
    random = np.random.RandomState([dimensions, code])
    rotation, _ = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
    sections = np.array_split(rotation, min(SECTIONS, dimensions), axis=1)
    words = [random.standard_normal((CODEWORDS, s.shape[1])) for s in sections]
    return rotation, [w / np.linalg.norm(w, axis=1, keepdims=True) for w in words]


def filters(vectors: np.ndarray) -> list[np.ndarray]:
    """The filters (as numbers) that each unit vector exceeds."""
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for code in range(CODES):
        rotation, words = product_code(vectors.shape[1], code)
        turned, gaps, at = vectors @ rotation, [], 0
        for w in words:
            scores = turned[:, at : at + w.shape[1]] @ w.T
            gaps.append(scores.max(axis=1, keepdims=True) - scores)
            at += w.shape[1]
        for i in range(len(vectors)):
            lost, number = np.zeros(1), np.full(1, code, np.int64)
            for gap in gaps:  # keep the partial directions that can still exceed
                near = np.flatnonzero(gap[i] <= MARGIN)
                total = lost[:, None] + gap[i][near]
                a, b = np.nonzero(total <= MARGIN)
                lost, number = total[a, b], number[a] * CODEWORDS + near[b]
            found[i].append(number)
    return [np.concatenate(f) for f in found]


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _list_decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for size, part in frame.groupby(frame["vector"].map(len)):
            decoded = filters(_unit_rows(part["vector"]))
            yield pd.DataFrame(
                {
                    # vectors of different sizes never meet
                    "bucket": np.concatenate(decoded) * 65536 + size % 65536,
                    "uid": np.repeat(part["uid"].to_numpy(), [len(d) for d in decoded]),
                }
            )


def _cap_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, starts in whole_units(frames):
        uid, links = frame["uid"].to_numpy(), []
        for a, b in zip(starts[:-1], starts[1:]):
            rows = _unit_rows(frame["vector"].iloc[a:b])
            links += [(uid[a + i], uid[a + j]) for i, j in spanning_links(b - a, lambda i, left: rows[left] @ rows[i] >= THRESHOLD)]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _count_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, starts in whole_units(frames):
        uid, copies, block = (frame[c].to_numpy() for c in ("uid", "copies", "block"))
        for a, b in zip(starts[:-1], starts[1:]):
            rows, own = _unit_rows(frame["vector"].iloc[a:b]), block[a:b] == frame["block_a"].iat[a]
            near = rows[own] @ rows[own if frame["block_a"].iat[a] == frame["block_b"].iat[a] else ~own].T >= THRESHOLD
            if frame["block_a"].iat[a] == frame["block_b"].iat[a]:
                np.fill_diagonal(near, False)
                yield pd.DataFrame({"uid": uid[a:b][own], "links": near @ copies[a:b][own]})
            else:
                yield pd.DataFrame({"uid": uid[a:b][own], "links": near @ copies[a:b][~own]})
                yield pd.DataFrame({"uid": uid[a:b][~own], "links": near.T @ copies[a:b][own]})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of
    ``embeddings`` (vec_id, embedding).

    Two vectors link at a cosine of at least 0.95. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    row with that id. Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing. Every row is a vector of its own, so repeated rows link
    with each other; a missing id is never the smallest unless all ids are missing. Other
    columns are ignored.
    """
    spoiled = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(~F.exists(vector, spoiled) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, vector).alias("vector"))
    classes = materialize(
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
        .select("*", F.monotonically_increasing_id().alias("uid")),
        "vectors",
    )
    caps = materialize(classes.select("uid", "vector").mapInPandas(_list_decode, "bucket long, uid long"), "caps")
    shared = caps.join(caps.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "bucket").select("bucket", "uid")
    met = pair_units(shared.join(classes.select("uid", "vector"), "uid"), BLOCK_ROWS)
    groups = materialize(components(met.mapInPandas(_cap_links, "a long, b long")), "groups")
    members = groups.withColumnRenamed("root", "bucket").join(classes.select("uid", "vector", "copies"), "uid")
    links = (
        pair_units(members, BLOCK_ROWS)
        .mapInPandas(_count_links, "uid long, links long")
        .groupBy("uid")
        .agg(F.sum("links").alias("links"))
    )
    labelled = classes.join(groups, "uid", "left").join(links, "uid", "left").withColumn("root", F.coalesce("root", "uid"))
    lowest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    labelled = labelled.join(lowest, "root").select(
        "vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(labelled, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
