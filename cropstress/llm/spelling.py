"""Grouping the spelling variants of a corpus's words.

Method, a trie frontier: all words form a trie whose edges are a distributed table. A state
(word, node, rest of the word, edits) starts at every node that the word passes. Its first
step spends the one edit on a letter and follows the run of letters after it; further steps
follow the rest run by run, one join with the edges each. States that reach the end of a
word within one edit make the two words neighbours.

An edge's run has at most RUN letters, or half of what is left of a longer word, so that
a word of a million letters takes 20 steps. A second trie holds the words reversed: an edit
in the first half of a word is in the second half there. So both tries only need nodes from
the middle of the words on, where few words share one. States that share a node and a run
meet only that node's edges, one per letter of the alphabet at most.

Nodes are hashes of the path to them, and neighbours are checked letter by letter at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropstress.llm.shingles import mix
from cropstress.session import materialize

# Words are runs of these letters, of which A-Z are lower-cased.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2

# A variant's form is at least this many times as frequent.
FORM_RATIO = 10

# Letters that one edge follows, and letters that are hashed at a time.
RUN, CHUNK = 8, 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def word_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of at least ``min_letters`` letters in
    the texts of ``docs``, A-Z in lower case. A null text has none."""
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}+"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _nodes(uid: np.ndarray, letters: np.ndarray, reverse: bool) -> pd.DataFrame:
    """The second half of the trie nodes of words of one length: the letter before and after
    each, how many letters are left, the run of letters from there and the node it ends at."""
    length = letters.shape[1]
    half = length - length // 2 if reverse else length // 2
    letters = (letters[:, ::-1] if reverse else letters).astype(np.uint64)
    sums = np.zeros((len(letters), length + 1), np.uint64)
    np.cumsum(letters * _powers(_BASE, length), axis=1, out=sums[:, 1:])
    node = mix(sums + np.uint64(reverse))
    at = np.arange(max(half, 1), length + 1)
    rest = length - at
    run = np.where(rest <= RUN, rest, (rest + 1) // 2)
    follows = mix((sums[:, at + run] - sums[:, at]) * _powers(_INVERSE, length + 1)[at])
    after = np.concatenate([letters, np.zeros((len(letters), 1), np.uint64)], axis=1)[:, at]
    columns = {
        "before": node[:, at - 1].view(np.int64), "node": node[:, at].view(np.int64), "run": follows.view(np.int64),
        "end": node[:, at + run].view(np.int64), "passed": letters[:, at - 1].astype(np.int32), "ahead": after.astype(np.int32),
    }
    table = pd.DataFrame({k: v.ravel() for k, v in columns.items()})
    table.insert(0, "uid", np.repeat(uid, len(at)))
    table["reverse"] = reverse
    table["rest"] = np.tile(rest, len(uid)).astype(np.int32)
    table["left"] = np.tile(rest - run, len(uid)).astype(np.int32)
    return table


NODE = "uid long, before long, node long, run long, end long, passed int, ahead int, reverse boolean, rest int, left int"


def _trie(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for length, words in frame.groupby(frame["word"].str.len()):
            step = max(1, CHUNK // length)
            for i in range(0, len(words), step):
                part = words.iloc[i : i + step]
                letters = np.frombuffer("".join(part["word"]).encode("utf-32-le"), np.uint32).reshape(len(part), length)
                for reverse in (False, True):
                    yield _nodes(part["uid"].to_numpy(), letters, reverse)


def _key(node: str) -> Column:
    """What a state and an edge must agree in: node, letters left and the run that follows."""
    return F.xxhash64(node, "rest", "run")


def near_words(words: DataFrame) -> DataFrame:
    """``uid`` and ``near``, the uid of a word that differs by exactly one letter inserted,
    deleted or replaced, for every such pair among ``words`` (uid, word), both ways round."""
    trie = materialize(words.select("uid", "word").mapInPandas(_trie, NODE), "trie")
    # one free letter and the run after it; words that share both share the edge
    free = trie.select(_key("before").alias("key"), "passed", "end", "left").repartition("key").distinct()
    at_letter = trie.select("uid", "reverse", _key("before").alias("key"), F.col("passed").alias("own"), F.lit(True).alias("replaced"))
    at_node = trie.select("uid", "reverse", _key("node").alias("key"), F.col("ahead").alias("own"), F.lit(False).alias("replaced"))
    # a pair of replaced letters is found from one side, an inserted letter from the shorter word
    edited = F.when(F.col("replaced"), F.col("passed") > F.col("own")).otherwise(F.col("passed") != F.col("own"))
    states = at_letter.union(at_node).join(free, "key").where(edited).select("uid", "reverse", F.col("end").alias("node"), "left")
    states = materialize(states, "states")

    edges = trie.where("rest > 0").select(_key("node").alias("key"), "end", "left")
    ends = trie.where("rest = 0").select("node", F.col("uid").alias("near"))
    found = []
    while True:
        found.append(states.where("left = 0").join(ends, "node").select("uid", "near"))
        onward = states.where("left > 0").withColumnsRenamed({"left": "rest", "node": "reached"})
        if onward.isEmpty():
            break
        own = trie.select("uid", "reverse", "rest", "run")
        onward = onward.join(own, ["uid", "reverse", "rest"]).withColumn("key", _key("reached"))
        states = materialize(onward.join(edges.distinct(), "key").select("uid", "reverse", F.col("end").alias("node"), "left"), "states")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    pairs = pairs.distinct()
    spelled = words.select("uid", "word")
    checked = (
        pairs.join(spelled, "uid").join(spelled.withColumnsRenamed({"uid": "near", "word": "_near"}), "near")
        .where(F.levenshtein("word", "_near", 1) == 1)
        .select("uid", "near")
    )
    checked = materialize(checked, "near")
    return checked.union(checked.select("near", "uid"))


def group_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per distinct word of ``occurrences`` (word, one row each time it occurs) that
    has enough letters and occurs often enough.

    ``form`` is the near word of largest count (ties: the first in code-point order) if
    that is at least ten times as frequent, else null. ``root`` follows forms to the last
    one, the word itself if it has none. ``n``, ``n_near`` and ``form_n`` count the word, its
    near words and its form. Null words are left out; other columns are ignored.
    """
    counted = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = materialize(counted.select("*", F.monotonically_increasing_id().alias("uid")), "words")
    others = words.select(F.col("uid").alias("near"), F.struct((-F.col("n")).alias("rank"), "word", F.col("uid").alias("form_uid")).alias("other"))
    best = near_words(words).join(others, "near").groupBy("uid").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("other"))
    formed = -F.col("other.rank") >= FORM_RATIO * F.col("n")
    rows = words.join(best, "uid", "left").select(
        "uid", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(formed, c).alias(name) for c, name in (
            (F.col("other.word"), "form"), (-F.col("other.rank"), "form_n"), (F.col("other.form_uid"), "form_uid"))),
    )
    rows = materialize(rows, "variants")
    # each round doubles the steps that a link takes towards its root
    links = rows.where("form IS NOT NULL").select("uid", F.col("form_uid").alias("to"), F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("uid").alias("to"), F.col("to").alias("_to"), F.col("root").alias("_root"))
        longer = links.join(ahead, "to", "left").select(
            "uid", F.coalesce("_to", "to").alias("to"), F.coalesce("_root", "root").alias("root"), F.col("_to").isNotNull().alias("moved")
        )
        longer = materialize(longer, "roots")
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return rows.join(links.select("uid", F.col("root").alias("_root")), "uid", "left").select(
        "word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n"
    )
