"""Word shingles of many texts at once, as 64-bit hashes, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomial word hash, the shingle hash and the final mix.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Bytes of text hashed at a time, and texts whose shingles are made at a time: together
# they bound the working memory.
CHUNK, GROUP = 1 << 20, 512


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for n bytes; the usual size is kept."""
    if n > CHUNK:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if CHUNK not in _TABLES:
        _TABLES[CHUNK] = _powers(_BASE, CHUNK), _powers(_INVERSE, CHUNK)
    return _TABLES[CHUNK]


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the number of its first word (with the
    word count at the end). Words are separated by space and the bytes 9 to 13."""
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low = offsets[0]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low : offsets[-1]]
    offsets = offsets - low
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, side="right")))
        part = data[starts[i] : ends[j - 1]]
        up, down = _tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
        hashes[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return hashes, np.searchsorted(starts, offsets)


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of GROUP rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            yield batch.slice(at, GROUP)


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of every text, sorted within each text,
    and where each text's shingles start (with the total at the end). A text of fewer
    words has one shingle of all its words; a text without words has none."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[text_of]
    whole = (place + width <= counts[text_of]) | (place == 0)
    at, owner = np.flatnonzero(whole), text_of[whole]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(_powers(_BASE, width + 1)[1:]):
        total += np.where(at + k < first[owner + 1], padded[at + k], np.uint64(0)) * factor
    total = mix(total)
    starts = np.searchsorted(owner, np.arange(len(counts) + 1))
    sets = [np.unique(total[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return flat, np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
