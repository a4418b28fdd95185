"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Method, speculate and verify: a greedy longest match proposes the tokens of each new word.
A sequence of tokens is the one that merging would give exactly when every two neighbours
are compatible, that is, when merging the bytes of both gives back these two tokens. The
pairs of all new words are tested together, and only words with an incompatible pair are
merged step by step.

The vocabulary is a tokenizers file (JSON) with a byte-level BPE model; its path must be
readable on every machine.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOCABULARY = "byte_bpe_50k.json"

# The split into words that byte-level BPE merges within. White space is Unicode's.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# Pieces between white space, each with the one space before it: no word crosses them.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Pieces a worker remembers before it drops those met only once, pairs it remembers before it
# starts anew, and texts encoded at a time. Workers outlive their tasks, and so does what they remember.
KNOWN_PIECES, KNOWN_PAIRS, GROUP = 400_000, 250_000, 64

# Bytes from which a word's pairs are merged from a heap.
LONG_WORD = 200


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable, else the next free one from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encodes and decodes with one vocabulary, remembering the pieces it has met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {word: bytes(symbols[c] for c in word) for word in spec["model"]["vocab"] if word not in self.special}
        self.ids = {spelled[w]: i for w, i in spec["model"]["vocab"].items() if w in spelled}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(spelled[a], spelled[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.ids))
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self.compatible: dict[int, bool] = {}
        self._forget()
        lengths = np.zeros(max(self.bytes_of) + 1, np.int64)
        lengths[list(self.bytes_of)] = [len(b) for b in self.bytes_of.values()]
        self.token_lengths, self.token_starts = lengths, np.cumsum(lengths) - lengths
        self.token_bytes = np.frombuffer(b"".join(self.bytes_of[i] for i in sorted(self.bytes_of)), np.uint8)

    def _forget(self) -> None:
        self.pieces = {text: i for i, text in enumerate(self.special)}
        self.tokens = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.special) + 1)
        self.met_again = np.ones(len(self.special), bool)

    def _forget_rare(self) -> None:
        """Keep the special tokens and the pieces met again since the last time, or start anew
        if these are most of them."""
        kept = self.met_again
        if 2 * kept.sum() > KNOWN_PIECES:
            return self._forget()
        lengths = np.diff(self.starts)
        # the pieces are in the order of their numbers
        self.pieces = {piece: i for i, piece in enumerate(compress(self.pieces, kept.tolist()))}
        self.tokens = self.tokens[np.repeat(kept, lengths)]
        self.starts = np.concatenate([[0], np.cumsum(lengths[kept])])
        self.met_again = np.arange(len(self.pieces)) < len(self.special)

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by merging its best-ranked pair, leftmost first."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        parts, never = [word[i : i + 1] for i in range(len(word))], len(self.merges)
        rank = self.merges.get
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return [self.ids[p] for p in parts]

    def _merge_long(self, word: bytes) -> list[int]:
        """As ``merge``, with the pairs in a heap: n log n steps for n bytes."""
        end, rank = len(word), self.merges.get
        parts: list[bytes | None] = [word[i : i + 1] for i in range(end)]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            best, i = heappop(heap)
            j = after[i]
            # a pair is out of date if one of its parts has been merged since
            if parts[i] is None or j == end or rank((parts[i], parts[j])) != best:
                continue
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (r := rank((parts[i], parts[j]))) is not None:
                    heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank((parts[h], parts[i]))) is not None:
                heappush(heap, (r, h))
        return [self.ids[p] for p in parts if p is not None]

    def propose(self, word: bytes) -> list[int]:
        """The tokens of a word by longest match from the left."""
        found, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest)
            while word[at:end] not in self.ids:
                end -= 1
            found.append(self.ids[word[at:end]])
            at = end
        return found

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        proposed = [self.propose(w) for w in words]
        counts = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(words)), counts)
        inner = owner[1:] == owner[:-1]
        # a lone token must also be reachable by merging: it is paired with nothing
        alone = flat[np.cumsum(counts) - counts][counts == 1] if len(flat) else flat
        codes = np.concatenate([(flat[:-1] + 1 << 32 | flat[1:])[inner], alone])
        owners = np.concatenate([owner[1:][inner], np.flatnonzero(counts == 1)])
        distinct, place = np.unique(codes, return_inverse=True)
        if len(self.compatible) > KNOWN_PAIRS:
            self.compatible.clear()
        good = np.fromiter(map(self._fits, distinct.tolist()), bool, len(distinct))
        for i in np.unique(owners[~good[place]]).tolist():
            proposed[i] = self.merge(words[i])
        return proposed

    def _fits(self, code: int) -> bool:
        if code not in self.compatible:
            pair = [code >> 32 and (code >> 32) - 1, code & 0xFFFFFFFF][0 if code >> 32 else 1 :]
            self.compatible[code] = self.merge(b"".join(self.bytes_of[t] for t in pair)) == pair
        return self.compatible[code]

    def _learn(self, pieces: Iterable[str]) -> None:
        pieces = list(pieces)
        words = [_WORDS.findall(p) for p in pieces]
        distinct = list({w for ws in words for w in ws})
        tokens = dict(zip(distinct, self.encode_words([w.encode() for w in distinct])))
        found = [[t for w in ws for t in tokens[w]] for ws in words]
        self.pieces.update(zip(pieces, range(len(self.pieces), len(self.pieces) + len(pieces))))
        self.tokens = np.concatenate([self.tokens, np.fromiter((t for f in found for t in f), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])
        self.met_again = np.concatenate([self.met_again, np.zeros(len(pieces), bool)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids start."""
        cut = [[p for i, part in enumerate(self.split(t)) for p in ([part] if i % 2 else _PIECES.findall(part))] for t in texts]
        if len(self.pieces) > KNOWN_PIECES:
            self._forget_rare()
        known = len(self.pieces)
        new = set().union(*cut).difference(self.pieces)
        if new:
            self._learn(sorted(new))
        counts = [len(c) for c in cut]
        piece = np.fromiter((self.pieces[p] for c in cut for p in c), np.int64, sum(counts))
        self.met_again[piece[piece < known]] = True
        ids, ends = _gather(self.tokens, self.starts[piece], self.starts[piece + 1] - self.starts[piece])
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts that the ids between each two starts spell; broken UTF-8 becomes U+FFFD."""
        data, ends = _gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids])
        edges = np.concatenate([[0], ends])[starts].tolist()
        data = data.tobytes()
        return [data[a:b].decode(errors="replace") for a, b in zip(edges, edges[1:])]


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` one after the other, and where each ends."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    return values[at], ends


vocabulary = cache(Vocabulary)


def _encode(batches: Iterator[pa.RecordBatch], path: str, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(path)
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            part = batch.slice(at, GROUP)
            tokens, starts = words.encode([t or "" for t in part.column(text).to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(tokens, pa.int32()))
            yield _with_column(part, ids, lists)


def _decode(batches: Iterator[pa.RecordBatch], path: str, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(path)
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            part = batch.slice(at, GROUP)
            lists = part.column(ids)
            counts = np.asarray(lists.value_lengths().fill_null(0))
            starts = np.concatenate([[0], np.cumsum(counts)])
            yield _with_column(part, text, pa.array(words.decode(np.asarray(lists.flatten()), starts), pa.string()))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*batch.select(kept).columns, values], [*kept, name])


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])


def encode_texts(df: DataFrame, path: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of every whole text in the last column ``ids`` (an array),
    which replaces a column of that name. A null or empty text has no tokens. The strings
    of special tokens are encoded as these tokens. ``path`` defaults to the vocabulary file
    in the folder TOKENIZER_DIR."""
    run = partial(_encode, path=vocabulary_path(path), text=text, ids=ids)
    return df.mapInArrow(run, _schema(df, ids, T.ArrayType(T.IntegerType())))


def decode_tokens(df: DataFrame, path: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that ``ids`` spell in the last column ``text``, which replaces a
    column of that name. No ids, or a null, give an empty text."""
    run = partial(_decode, path=vocabulary_path(path), ids=ids, text=text)
    return df.mapInArrow(run, _schema(df, text, T.StringType()))


def encode_and_decode(
    df: DataFrame, path: str | None = None, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """As ``decode_tokens`` of ``encode_texts``, in one pass: a task then keeps one Python
    worker with the vocabulary instead of two, and the texts travel once."""
    path = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(_encode(batches, path, text, ids), path, ids, decoded)

    fields = [f for f in df.schema if f.name not in (ids, decoded)]
    added = [T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())]
    return df.mapInArrow(run, T.StructType(fields + added))
