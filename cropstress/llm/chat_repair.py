"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Blank and repeated turns have to go and truncated ones are costly to keep;
turns may be kept, get another role, be deleted or be inserted.

Method, a dynamic program over runs: every turn is a symbol for its role and fault. A
symbol acts on the four states that a conversation can be in as a matrix of costs, under
minimum and addition. Equal neighbouring symbols form a run, which is advanced by cached
powers of two of that matrix. The choices are then unrolled from the start, also by powers
of two.

Turns are numbered over all conversations, so one that holds a third of all rows is spread
over tasks. What reaches one task of it is a letter per turn, as in the audit it gets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropstress.operators.ordering import number_rows
from cropstress.session import materialize

# Costs of the edits; keeping a turn or its role costs nothing.
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

# One letter per turn: the initial of its role (o: any other), moved on by its fault.
ROLES, FAULTS = "suao", ("fine", "blank", "duplicate", "truncated")
SYMBOLS = {(role, fault): chr(ord("a") + len(FAULTS) * i + j) for i, role in enumerate(ROLES) for j, fault in enumerate(FAULTS)}
MEANING = {symbol: pair for pair, symbol in SYMBOLS.items()}
FOLLOWS = {"su", "ua", "au"}

# States: nothing yet, after a system turn, after a user turn, after an assistant turn; the
# state that each role leads to, and the role that a user or assistant turn has to take.
STATES = range(4)
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
DUE = {0: "u", 1: "u", 2: "a", 3: "u"}
ROLE_OF = {"u": "user", "a": "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60

# Turns whose letters are joined in one step, and edits that are returned at a time.
BLOCK_TURNS, EDIT_ROWS = 4096, 65536

Costs = tuple[int, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit's letter, its cost and the state after it."""
    role, fault = MEANING[symbol]
    yield "D", DELETE, state
    if fault in ("blank", "duplicate"):
        return
    extra = KEEP_TRUNCATED if fault == "truncated" else 0
    if state in NEXT[role]:
        yield "K", extra, NEXT[role][state]
    yield "R", REROLE + extra, NEXT[DUE[state]][state]


@lru_cache(None)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The least cost from each state to each other over 2^k turns with this symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in STATES) for j in STATES) for i in STATES)
    rows = []
    for start in STATES:
        row, state, spent = [NEVER] * 4, start, 0
        for _ in STATES:  # turns inserted before this one
            for _, cost, after in _edits(symbol, state):
                row[after] = min(row[after], spent + cost)
            state, spent = NEXT[DUE[state]][state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, k: int, after: Costs) -> Costs:
    """Least costs to the end before 2^k turns, from those after them."""
    return tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, k))


@lru_cache(1 << 16)
def _unroll(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of 2^k turns and the state after them. ``after`` are least costs to the
    end, less their minimum. Of equally cheap edits the first letter wins."""
    if k:
        left, middle = _unroll(symbol, k - 1, state, _level(_before(symbol, k - 1, after)))
        right, end = _unroll(symbol, k - 1, middle, after)
        return left + right, end
    best = _before(symbol, 0, after)[state]
    options = [(letter, after_state) for letter, cost, after_state in _edits(symbol, state) if cost + after[after_state] == best]
    inserted = NEXT[DUE[state]][state]
    if INSERT + _before(symbol, 0, after)[inserted] == best:
        options.append(("I", inserted))
    letter, reached = min(options)
    if letter != "I":
        return letter, reached
    rest, end = _unroll(symbol, 0, reached, after)
    return letter + rest, end


def _level(costs: Costs) -> Costs:
    low = min(costs)
    return tuple(min(c - low, NEVER) for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the edits' initials in order (Delete,
    Insert, Keep, Rerole); of equally cheap ones the first in ASCII order."""
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    costs, pieces = AT_END, []
    for symbol, n in reversed(runs):
        for k in range(n.bit_length()):
            if n >> k & 1:
                pieces.append((symbol, k, _level(costs)))
                costs = _before(symbol, k, costs)
    state, audit = 0, []
    for piece in reversed(pieces):
        letters, state = _unroll(*piece[:2], state, piece[2])
        audit.append(letters)
    return costs[0], "".join(audit) + "I" * (AT_END[state] // INSERT)


_solved = lru_cache(1 << 14)(cheapest_edits)

REPORT = "start long, symbols string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for start, symbols in zip(frame["start"], frame["symbols"]):
            faults = [sum(symbols.count(SYMBOLS[role, fault]) for role in ROLES) for fault in FAULTS[1:]]
            roles = "".join(MEANING[s][0] for s in symbols)
            illegal = sum(a + b not in FOLLOWS for a, b in zip(roles, roles[1:]))
            # short conversations have few different forms
            rows.append((start, symbols, *faults, illegal, *(_solved if len(symbols) < 64 else cheapest_edits)(symbols)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def _turn_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each turn (by place) the roles to write there: of turns inserted before it, then
    its own as a capital (S if it keeps its role), then of turns inserted at the end."""
    def table(places: list[int], written: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(written, pa.string())], ["place", "written"])

    for batch in batches:
        places, written = [], []
        for start, symbols, audit in zip(*(batch.column(c).to_pylist() for c in ("start", "symbols", "audit"))):
            place, role, roles = start, "", ""
            for letter in audit:
                if letter != "D":
                    role = MEANING[symbols[place - start]][0] if letter == "K" else "a" if role == "u" else "u"
                    roles += {"I": role, "K": "S", "R": role.upper()}[letter]
                if letter == "I":
                    continue
                if len(places) == EDIT_ROWS:
                    yield table(places, written)
                    places, written = [], []
                places.append(place)
                written.append(roles)
                place, roles = place + 1, ""
            written[-1] += roles
        if places:
            yield table(places, written)


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired turns (conv_id,
    ``place``, ``part``, role, text), in order of place and part."""

    report: DataFrame
    turns: DataFrame


def _joined(df: DataFrame, keys: list[str], order: str, value: str, *others: Column) -> DataFrame:
    """The strings ``value`` of each group joined in order."""
    rows = F.array_sort(F.collect_list(F.struct(order, value)))
    return df.groupBy(*keys).agg(F.array_join(F.transform(rows, lambda r: r[value]), "").alias(value), *others)


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find the faults of all conversations (conv_id, turn, role, text) and repair them.

    The report gives conv_id, ``gaps`` (turn numbers missing between the first and last), the
    rows whose first fault is ``blank`` (no text), ``duplicate`` (role and text came before)
    or ``truncated`` (no sentence ends it), the ``illegal`` neighbours by role, the ``cost``
    and the ``audit`` of the repair.

    Turns are ordered by turn, role and text, nulls first. A null role or text reads as one
    space, so such a text is blank. Rows without conv_id are one conversation. Repeated rows
    are duplicates of the first; other columns are ignored.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)
    turns = number_rows(rows, ["conv_id", "turn", "role", "text"], 0, "place")
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    initial = F.left("role", F.lit(1))
    narrow = materialize(
        turns.select(
            "conv_id", "turn", "place", F.when(initial.isin(*"sua"), initial).otherwise("o").alias("initial"), last.alias("last"),
            F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
        ),
        "turns",
    )
    first = narrow.groupBy("conv_id", "a", "b").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    )
    number = (F.instr(F.lit(ROLES), F.col("initial")) - 1) * len(FAULTS) + fault
    symbol = F.char(number + ord("a")).alias("symbols")
    marked = narrow.join(first, "place", "left").select("conv_id", "place", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), symbol)
    letters = _joined(marked, ["conv_id", "block"], "place", "symbols", F.min("place").alias("start"))
    letters = _joined(letters, ["conv_id"], "block", "symbols", F.min("start").alias("start"))
    solved = materialize(letters.select("start", "symbols").mapInPandas(_solve, REPORT), "repairs")

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = narrow.groupBy("conv_id").agg(F.min("place").alias("start"), F.coalesce(span, F.lit(0)).alias("gaps"))
    report = gaps.join(solved, "start").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = solved.select("start", "symbols", "audit").mapInArrow(_turn_edits, "place long, written string")
    written = turns.join(edits.where("written != ''"), "place").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("written", "")).alias("part", "_as")
    )
    own = F.col("_as").isin(*"SUA")
    role = F.when(F.col("_as") == "S", F.col("role")).when(F.lower("_as") == "u", ROLE_OF["u"]).otherwise(ROLE_OF["a"])
    repaired = written.where("_as != ''").select(
        "conv_id", "place", "part", role.alias("role"), F.when(own, F.col("text")).otherwise("").alias("text")
    )
    return Repair(report, repaired)


def _hash_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest is not None:
                    yield done()
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if digest is not None:
        yield done()


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 digest of its turns as lines ``role:text``. The texts
    stream through the task in order, so a long conversation needs no more memory."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.select("conv_id", "role", "text").mapInArrow(_hash_stream, "conv_id long, sha256 string")
