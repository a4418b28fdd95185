"""Quality rules that clean a text line by line, then judge what is left.

Method: rules for punctuation, navigation and boilerplate are evaluated on every line.
Lines that fail are removed, and a document that loses too much of its text is rejected.
Documents that are very short or repeat themselves are rejected first. Everything is a
DataFrame expression over one row, so a document never leaves its task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropstress.llm.documents import SPACE, let

SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\x0b\x0c\r"

# Documents need this many words, and at most this percentage of them in repeated windows
# of WINDOW words.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5

# A line fails on more punctuation marks than this per word, on this many menu separators,
# if at least every second word is a link, or, with at most BOILERPLATE_WORDS words, on a
# boilerplate phrase or an end that breaks off in dots, as teasers do.
MARKS_PER_WORD, MENU_SEPARATORS, BOILERPLATE_WORDS = 1.5, 3, 25
MARK = r"[!-/:-@\[-`{-~]"
MENU, MENU_SIGNS = r"[|»›•·]|\s(?:>|::)\s", ("|", "»", "›", "•", "·", ">", "::")
# Phrases begin at a word, with one of a few letters: most places in a line are skipped fast.
BOILERPLATE = (
    r"\b(?=[acelprstuACELPRSTU])(?i:all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy"
    r"|(?:uses?|accept) (?:all )?cookies|enable javascript|click here|sign up for|log ?in to|share (?:this|on)\b)"
)

# The largest part of a text's characters that cleaning may remove.
MAX_LOST = 0.7


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(found: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur at least twice."""
    def windows(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - WINDOW)
        return F.when(F.size(ws) > WINDOW, F.transform(starts, lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(WINDOW)))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        twice = let(twice, lambda p: F.array_sort(F.transform(p, lambda x: x["i"])))
        # a window adds the words up to where the next repeated one starts
        steps = let(twice, lambda s: F.transform(s, lambda a, i: F.least(F.coalesce(F.get(s, i + 1) - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    count = let(windows(found), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(count, F.lit(0)).cast("long")


def line_passes(line: Column) -> Column:
    """Whether a line with words is running text: not mostly marks or links, nor a menu,
    teaser or boilerplate."""
    inside = F.trim(line)
    count = F.length(inside) - F.length(F.replace(F.replace(inside, F.lit(" "), F.lit("")), F.lit("\t"), F.lit(""))) + 1
    marks = F.regexp_count(line, F.lit(MARK)) <= F.greatest(count * MARKS_PER_WORD, F.lit(3.0))
    separated = reduce(lambda a, b: a | b, [line.contains(sign) for sign in MENU_SIGNS])
    menu = ~separated | (F.regexp_count(line, F.lit(MENU)) < MENU_SEPARATORS)
    links = (F.length(line) - F.length(F.replace(line, F.lit("://"), F.lit("")))) / 3
    end = F.rtrim(line)
    short = end.endswith("...") | end.endswith("…") | line.rlike(BOILERPLATE)
    return marks & menu & ~(line.contains("://") & (2 * links >= count)) & ~((count <= BOILERPLATE_WORDS) & short)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, ``cleaned`` (the text without the lines that fail) and ``kept``.

    A null text counts as empty: no words, so it fails. Columns of these names are replaced,
    other columns and repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blank = lambda line: F.btrim(line, F.lit(_WHITE)) == ""
    measured = docs.withColumns(
        {
            "word_chars": F.length(F.translate(text, _WHITE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(
                F.filter(F.split(text, "\n"), lambda line: ~blank(line)), lambda ls: F.size(ls) - F.size(F.array_distinct(ls))
            ).cast("long"),
            "_words": let(words(text), lambda ws: F.struct(F.size(ws).cast("long").alias("n"), repeated_words(ws).alias("repeated"))),
            "cleaned": F.array_join(F.filter(F.split(text, "\n"), lambda line: blank(line) | line_passes(line)), "\n"),
        }
    )
    measured = measured.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated")}).drop("_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.length(F.translate("cleaned", _WHITE, ""))
    return measured.withColumns(
        {"base_failed": failed, "kept": ~failed & (left >= (1 - MAX_LOST) * F.col("word_chars"))}
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines; columns stay as they were."""
    kept = judged(docs.select(F.struct("*").alias("_row"), "text")).where("kept")
    return kept.select(*(F.col("cleaned").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
