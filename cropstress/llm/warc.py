"""Web archives: WARC records in Zstandard frames, written and read with Spark.

An archive file starts with a skippable frame that holds a compression dictionary. Each
record is a frame of its own, so a reader loads the dictionary, then decodes and checks
record after record. Payloads seen before are stored as revisits that refer to the record
holding them.

Spark's own writer and reader move the bytes, so archives may lie wherever Spark can read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A skippable frame of this number, at the start of the file, holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame. It separates the rows that Spark's text writer puts into a
# file, and readers of Zstandard skip it.
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")

# Payloads from this size on are stored once. Records that a file's dictionary is trained
# on, at most, and the size of the dictionary.
REVISIT_BYTES = 1000
SAMPLE_RECORDS, DICTIONARY_BYTES = 500, 32768

# Compressed bytes after which a new archive starts, since readers take in whole archives.
ARCHIVE_BYTES = 64 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive breaks its format."""


def _clean(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", _clean(url or "")),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames of one archive after another: ``archive`` and ``place`` number them."""
    compressor, dictionary, archive, place, size = None, [], 0, 0, 0
    for frame in frames:
        columns = ("page_id", "url", "payload", "digest", "refers_to", "revisit")
        records = [
            _record(None if pd.isna(i) else int(i), u, p, d, None if pd.isna(r) else int(r), v)
            for i, u, p, d, r, v in zip(*(frame[c] for c in columns))
        ]
        if compressor is None and records:
            trained = _dictionary(records[:SAMPLE_RECORDS])
            compressor = zstandard.ZstdCompressor(dict_data=trained, write_content_size=True)
            data = trained.as_bytes() if trained else b""
            dictionary = [struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data] if trained else []
        rows = []
        for record in records:
            if size >= ARCHIVE_BYTES:
                archive, size = archive + 1, 0
            packed = compressor.compress(record)
            for written in [packed] if size else [*dictionary, packed]:
                rows.append((archive, place, written))
                size, place = size + len(written), place + 1
        yield pd.DataFrame(rows, columns=["archive", "place", "frame"])


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """None if the samples are too few or too small to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in the new
    folder ``path``: one for each partition read, or more if it exceeds ARCHIVE_BYTES.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at least 1000
    bytes, the page with the largest id is stored in full and the others revisit it; rows
    repeated under that id are all stored in full. If no such page has an id, all are.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = (
        rows.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    revisit = F.coalesce(F.col("refers_to") != F.coalesce("page_id", F.col("refers_to") - 1), F.lit(False))
    # small payloads have no partner: their own key spreads them, also if all are empty
    key = F.when(F.length("payload") >= REVISIT_BYTES, F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id", "url")))
    records = rows.withColumn("key", key).join(holders.withColumnRenamed("digest", "key"), "key", "left").withColumn("revisit", revisit)
    frames = records.select("page_id", "url", "payload", "digest", "refers_to", "revisit").mapInPandas(
        _frames, "archive int, place long, frame binary")
    ordered = frames.sortWithinPartitions("archive", "place").select("archive", F.col("frame").cast("string").alias("value"))
    ordered.write.partitionBy("archive").option("lineSep", SEPARATOR).option("compression", "none").text(path)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decoded frames of an archive, one record each."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ArchiveError(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ArchiveError(f"cut off in the frame at byte {at}")
            if magic == DICTIONARY_MAGIC and at == 0:
                data = bytes(view[8 : 8 + size])
                if data[:4] == struct.pack("<I", FRAME_MAGIC):  # it may be compressed itself
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ArchiveError(f"no frame at byte {at}")
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ArchiveError("cut off in the last frame")
            piece = view[at : at + 65536]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of a record, after checking its version, lengths and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError(f"not a WARC record: {version[:40]!r}")
    length = int(fields.get("content-length", -1))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record {fields.get('warc-record-id')} does not have its stated length")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(\d+|-\d+)>", fields.get(name, ""))) else None
    kind, digest = fields.get("warc-type"), _hex(fields.get("warc-payload-digest"))
    payload = stated = None
    if kind in ("response", "revisit"):
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        found = re.search(rb"(?mi)^content-length: *(\d+)", http)
        stated = int(found[1]) if found else None
    if kind == "response":
        held = hashlib.sha1(payload).hexdigest()
        if stated not in (None, len(payload)) or digest not in (None, held):
            raise ArchiveError(f"record {fields.get('warc-record-id')} does not hold its stated payload")
        digest, stated = held, len(payload)
    return {
        "page_id": number("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": stated,
        "payload": payload if kind == "response" else None,
    }


def _hex(digest: str | None) -> str | None:
    """A SHA-1 digest in lower-case hex, from hex or base 32; null for other algorithms."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for archive in frame["content"]:
            rows: list[dict] = []
            for record in read_frames(archive):
                rows.append(parse_record(record))
                if len(rows) == 500:
                    yield _table(rows)
                    rows = []
            yield _table(rows)


def _table(rows: list[dict]) -> pd.DataFrame:
    columns = [c.split()[0] for c in RECORD.split(", ")]
    return pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in the folder ``path``: page_id, url, record_type,
    refers_to, payload_digest (lower-case hex SHA-1), payload_bytes, and payload (null for
    revisits). Records of other kinds, such as warcinfo, have no payload, and archives of
    other writers no page_id. A damaged archive fails the job. An archive is one row for
    Spark, so those of other writers must stay under 2 GB."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(_read, RECORD)


def digests(records: DataFrame) -> DataFrame:
    columns: list[str | Column] = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.select(*columns)
