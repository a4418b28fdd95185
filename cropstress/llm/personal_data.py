"""Personal data in whole texts, found by expanding anchors.

Method: one Aho-Corasick pass over a text finds its anchors: at-signs, plus signs,
digits, address schemes and words that announce an identifier. At each anchor a small
parser expands to both sides as far as that kind of identifier allows, and checks it.
Text without anchors costs only the one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed: the first four are always whole-text
# matches of a fixed pattern, the others depend on their anchor.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "address", "account", "iban", "key"]

# Words that announce an account or its credential when ":", "=", "#" and a value follow.
CUES = [
    "account", "account number", "acct", "api key", "api_key", "apikey", "customer id", "iban", "login",
    "passport", "password", "passwd", "secret", "ssn", "tax id", "token", "user id", "user", "username",
]

# Public formats of access keys, by how they begin: what follows in full.
KEY_FORMATS = {
    "AKIA": r"[A-Z0-9]{16}", "ASIA": r"[A-Z0-9]{16}", "AIza": r"[A-Za-z0-9_-]{35}", "ghp_": r"[A-Za-z0-9]{36}",
    "gho_": r"[A-Za-z0-9]{36}", "ghs_": r"[A-Za-z0-9]{36}", "glpat-": r"[A-Za-z0-9_-]{20}", "xoxb-": r"[A-Za-z0-9-]{24,}",
    "xoxp-": r"[A-Za-z0-9-]{24,}", "eyJ": r"[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
}

# A word of letters and digits is a key by its shape if it has this length and as many
# different characters.
KEY_LENGTH, KEY_SIGNS = range(32, 129), 10

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# user:secret@host after a scheme, and the value after an identifier cue
_OWNER = re.compile(r"[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+")
_VALUE = re.compile(r"[ \t]*[:=#][ \t]*[\"']?([A-Za-z0-9][A-Za-z0-9_./+-]{5,})")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_WORD = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
_KEYS = {start: re.compile(re.escape(start) + rest + r"(?![A-Za-z0-9])") for start, rest in KEY_FORMATS.items()}
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in ("@", "+", *_DIGITS):
        automaton.add_word(sign, (sign if sign in "@+" else "digit", 1))
    automaton.add_word("://", ("scheme", 3))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper(), cue.title()}:
            automaton.add_word(form, ("cue", len(form)))
    for start in KEY_FORMATS:
        automaton.add_word(start, (start, len(start)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether the check digits of an account number fit the rest of it."""
    moved = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def _count_digits(text: str) -> int:
    return sum(c in _DIGITS for c in text)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind as in KINDS, then start. Spans of
    one kind never overlap; a candidate that fails its check is skipped as a whole."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    passed = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        passed[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at and text[at - 1] in _DIGITS:
                continue
            if at >= passed["ip"] and (m := _IP.match(text, at)):
                # a part of over three significant digits is above 255 whatever its length
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
            if at >= passed["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
            if at - 2 >= passed["iban"] and not (at > 2 and text[at - 3].isalnum()) and (m := _IBAN.match(text, at - 2)):
                take("iban", at - 2, m.end(), valid_iban(m[0]))
            if at >= passed["key"]:
                start = end = at
                while start > passed["key"] and text[start - 1] in _WORD:
                    start -= 1
                while end < len(text) and text[end] in _WORD:
                    end += 1
                word = text[start:end] if end - start in KEY_LENGTH else ""
                take("key", start, end, not (word.isdigit() or len(set(word)) < KEY_SIGNS))
        elif anchor == "+":
            if at >= passed["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= _count_digits(m[0]) <= 15)
        elif anchor == "@":
            start = at
            while start > passed["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor in KEY_FORMATS:
            if at >= passed["key"] and not (at and text[at - 1] in _WORD) and (m := _KEYS[anchor].match(text, at)):
                take("key", at, m.end(), True)
        elif anchor == "scheme":
            start = at
            while start > passed["address"] and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (m := _OWNER.match(text, last + 1)):
                take("address", start, m.end(), True)
        elif at >= passed["account"] and not (at and text[at - 1].isalnum()) and (m := _VALUE.match(text, last + 1)):
            if any(c in _DIGITS for c in m[1]):
                take("account", m.start(1), m.end(1), True)
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "")] for t in frame["text"]]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) in code points with the end
    exclusive, for every row of ``docs`` (doc_id, text).

    Kinds: email, ip, card (16 to 19 digits with a valid check digit), phone (with a plus
    sign), address (a URL that names its user), account (the value after a word such as
    "password:"), iban (with valid check digits) and key (access keys of known formats, and
    long words that mix letters and digits). A null or empty text has no spans. Rows are treated one by one, so
    repeated rows and ids all come back; other columns are ignored.
    """
    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_scan, schema)
