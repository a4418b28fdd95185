"""Chat formatting that emits the turns which conversations share only once.

Method: conversations that begin with the same turns form a prefix tree. Sorted by their
turns, they come in depth-first order, and each turn is written once where the tree first
reaches it. Every written turn (a segment) carries the position its first character has in
its conversation, and the intervals of the text it attends to: its ancestors.

Trees are cut into packs of bounded size, as training sequences are; a pack repeats the
turns it needs. So a first turn that a third of all conversations share spreads over many
packs and tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropstress.llm.bpe import vocabulary, vocabulary_path

# The template is <turn>ROLE<text>TEXT</turn>. Inside roles and texts a backslash goes
# before every backslash and splits every control string after its "<".
_CONTROL = re.compile(r"<(?=/?turn>|text>)")
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)

# Characters of roles and texts, and conversations, at which a pack is full; a longer
# conversation has a pack of its own.
PACK_CHARS, PACK_CONVERSATIONS = 65_536, 4_096
LEARNED_ROLE = "assistant"

_SPAN = "array<struct<start:long,end:long>>"
PACK = (
    f"text string, segments array<struct<start:long,end:long,position:long,attends:{_SPAN}>>, "
    f"loss {_SPAN}, conversations array<struct<conv_id:long,segment:int>>"
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class _Pack:
    """The segments written so far, and the path from the root to the last one."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.segments: list[dict] = []
        self.loss: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and turns[n] == self.path[n][0]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        del self.path[self.shared(turns):]
        for role, text in turns[len(self.path):]:
            head, body = f"<turn>{escape(role)}<text>", escape(text)
            start, end = self.size, self.size + len(head) + len(body) + len("</turn>")
            position, attends = 0, []
            if self.path:
                parent = self.segments[self.path[-1][1]]
                position = parent["position"] + parent["end"] - parent["start"]
                attends = extend(parent["attends"], parent)
            if role == LEARNED_ROLE:
                self.loss.append({"start": start + len(head), "end": start + len(head) + len(body)})
            self.path.append(((role, text), len(self.segments)))
            self.segments.append({"start": start, "end": end, "position": position, "attends": attends})
            self.parts += [head, body, "</turn>"]
            self.size = end
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def row(self) -> pd.DataFrame:
        row = {"text": "".join(self.parts), "segments": self.segments, "loss": self.loss, "conversations": self.conversations}
        return pd.DataFrame({k: [v] for k, v in row.items()})


def extend(spans: list[dict], last: dict) -> list[dict]:
    """``spans`` and one more, joined to the one before it if they touch."""
    start = last["start"]
    if len(spans) and spans[-1]["end"] == start:
        spans, start = spans[:-1], spans[-1]["start"]
    return [*spans, {"start": start, "end": last["end"]}]


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pack = _Pack()
    for frame in frames:
        for conv_id, rows in zip(frame["conv_id"], frame["turns"]):
            turns = [(t["role"], t["text"]) for t in rows]
            grown = sum(len(r) + len(t) for r, t in turns[pack.shared(turns):])
            full = len(pack.conversations) >= PACK_CONVERSATIONS
            if pack.segments and (full or pack.size + grown > PACK_CHARS):
                yield pack.row()
                pack = _Pack()
            pack.add(None if pd.isna(conv_id) else int(conv_id), turns)
    if pack.segments:
        yield pack.row()


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Packs of formatted conversations from rows (conv_id, turn, role, text).

    Each pack has its ``text``; its ``segments`` with start, end, position and the spans they
    attend to besides themselves; the ``loss`` mask as spans of what assistants say; and
    its ``conversations`` with their last segment. Offsets count code points.

    Turns are ordered by turn, then role, then text, nulls first; repeated rows are turns of
    their own. A null role or text counts as empty, and rows without conv_id are one
    conversation. Other columns are ignored.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(filled)).alias("turns"))
    keyed = grouped.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")).mapInPandas(_pack, PACK)


def _restore(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for text, segments, loss, conversations in frame[["text", "segments", "loss", "conversations"]].itertuples(index=False):
            rows = []
            for conversation in conversations:
                last = segments[conversation["segment"]]
                spans = extend(list(last["attends"]), last)
                formatted = "".join(text[s["start"] : s["end"]] for s in spans)
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(formatted)]
                learned = [unescape(text[m["start"] : m["end"]]) for s in spans for m in loss if s["start"] <= m["start"] and m["end"] <= s["end"]]
                rows.append((conversation["conv_id"], formatted, turns, learned))
            out = pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "learned"])
            yield out.astype({"conv_id": "Int64"})


def read_conversations(packs: DataFrame) -> DataFrame:
    """Every conversation of the packs: conv_id, its ``formatted`` text, its ``turns`` (role,
    text) and the texts ``learned`` under the loss mask, read through the attention spans."""
    schema = "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>"
    return packs.mapInPandas(_restore, schema)


def digests(conversations: DataFrame) -> DataFrame:
    """One row of counts and SHA-256 digests per conversation read back."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


TOKEN_PACK = PACK.replace("text string", "token_ids array<int>")


def _tokenize(frames: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    words = vocabulary(path)
    special = re.compile("|".join(map(re.escape, words.special)) or "(?!)")
    for frame in frames:
        rows = []
        for text, segments, loss, conversations in frame[["text", "segments", "loss", "conversations"]].itertuples(index=False):
            # tokens end where segments and masks do, and inside strings that mean a special token
            edges = {0, len(text), *(s[k] for s in [*segments, *loss] for k in ("start", "end"))}
            edges = sorted(edges | {m.start() + 1 for m in special.finditer(text)})
            ids, starts = words.encode([text[a:b] for a, b in zip(edges, edges[1:])])
            at = dict(zip(edges, starts.tolist()))
            moved = lambda spans: [{"start": at[s["start"]], "end": at[s["end"]]} for s in spans]
            placed = []
            for segment, own in zip(segments, moved(segments)):
                attends = moved(segment["attends"])
                placed.append({**own, "position": sum(a["end"] - a["start"] for a in attends), "attends": attends})
            rows.append((ids.tolist(), placed, moved(loss), conversations))
        yield pd.DataFrame(rows, columns=["token_ids", "segments", "loss", "conversations"])


def tokenize_packs(packs: DataFrame, path: str | None = None) -> DataFrame:
    """``packs`` as models train on them: ``token_ids`` in place of the text, and all offsets
    and positions counted in tokens. A token's position id is its segment's position and its
    place in the segment. Text that spells a special token is encoded as ordinary text.
    ``path`` is the vocabulary file, by default the one in the folder TOKENIZER_DIR."""
    return packs.mapInPandas(partial(_tokenize, path=vocabulary_path(path)), TOKEN_PACK)
