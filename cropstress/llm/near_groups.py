"""Comparing the rows of a bucket pair by pair, in units of bounded size.

A bucket may hold a third of all rows. It is cut into blocks, and every pair of
blocks becomes a unit of work of its own, so no task holds a whole large bucket and
no pair of rows is missed. Inside a unit only what the caller derives from the pairs
leaves the task (sums, or links that span a group), never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["bucket", "block_a", "block_b"]


def pair_units(members: DataFrame, rows_per_block: int, weight_per_block: int | None = None) -> DataFrame:
    """The rows of ``members`` (bucket, uid, ...) laid out so that each unit's rows are
    neighbours in one partition: the input of ``whole_units``.

    Buckets with one row are left out. ``block`` tells which block a row belongs to;
    a unit with ``block_a < block_b`` exists to compare rows of different blocks.
    ``weight_per_block`` also bounds the sum of the column ``weight`` in a block.
    """
    total = F.sum("weight") if weight_per_block else F.lit(0)
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_rows"), total.alias("_weight"))
    blocks = F.greatest(
        F.ceil(F.col("_rows") / rows_per_block), F.ceil(F.col("_weight") / (weight_per_block or 1))
    ).cast("int")
    placed = (
        members.join(sizes.where("_rows > 1"), "bucket")
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("uid", F.lit("block")), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("block_a", F.least("block", "_other"))
        .withColumn("block_b", F.greatest("block", "_other"))
        .drop("_rows", "_weight", "_blocks", "_other")
    )
    return placed.repartition(*UNIT).sortWithinPartitions(*UNIT)


def whole_units(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that hold whole units only, each with the row numbers where its units
    start (and the row count at the end)."""
    rest = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        starts = _starts(frame)
        rest = frame.iloc[starts[-2]:].reset_index(drop=True)
        if len(starts) > 2:
            yield frame.iloc[: starts[-2]], starts[:-1]
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _starts(frame: pd.DataFrame) -> np.ndarray:
    key = frame[UNIT].to_numpy()
    changed = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
    return np.concatenate([[0], changed, [len(frame)]])


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever rows of 0..n-1 are connected through near pairs.

    ``near(i, rows)`` tells which of ``rows`` are near row i. Each row is compared with
    the rows not yet reached, so a dense group costs about one comparison per row.
    """
    left, queue = np.arange(n), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        i = queue.pop()
        hit = near(i, left)
        found = left[hit]
        if len(found):
            yield from ((i, j) for j in found)
            queue.extend(found)
            left = left[~hit]
