"""Converts legacy ARC web archives to WARC and reads WARC back.

An ARC file starts with a version block that names the fields of the header
lines after it; every record is one such line and as many bytes as it declares.
The converter derives what ARC lacks: identifiers, ISO timestamps, record types
and digests. Equal payloads are stored once: the newest capture keeps its
payload, and the others become revisit records that refer to it.

Archives are ordinary files. Each holds one segment, so that a task can read it
whole, and is compressed as a whole.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.settings import new_work_dir

SEGMENT_BYTES = 16_000_000
# Smaller payloads are always stored; a revisit record would hardly be shorter.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE = ("record_id string, uri string, ip string, date string, http boolean, payload_at long, payload_bytes long, "
            "payload_digest string")


def write_archives(records: DataFrame, path: str, opening: Callable[[int], bytes], end: str) -> None:
    """Write the binary column ``record`` as compressed archives of about ``SEGMENT_BYTES``.

    ``opening`` makes the first record of the n-th archive of a task. Every
    record must close with ``end``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, count = [], 0, 0
        for batch in batches:
            for record in batch.column(0):
                parts = parts or [opening(count)]
                parts.append(record.as_py())
                size += len(parts[-1])
                if size >= SEGMENT_BYTES:
                    yield segment(parts)
                    parts, size, count = [], 0, count + 1
        if parts:
            yield segment(parts)

    def segment(parts: list[bytes]) -> pa.RecordBatch:
        # The writer of text files puts the last line end back.
        return pa.RecordBatch.from_arrays([pa.array([b"".join(parts)[:-len(end)]], pa.binary())], ["segment"])

    (records.select("record").mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", end).option("compression", "gzip").option("maxRecordsPerFile", 1).text(path))


def _read_archives(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``parse`` makes of the path and content of every archive below ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                data = content.as_py()
                rows, size = [], 0
                for row in parse(name.as_py(), gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size >= SEGMENT_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r)) for r in rows], kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r)) for r in rows], kinds)

    arrow = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    kinds = pa.schema([(name, arrow[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


# Addresses of captures may look like a version block's own, so its content decides.
_VERSION = re.compile(rb"\d+ \d+ [^\n]*\nURL ", re.IGNORECASE)


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields by lower-case name, block) of every record but version blocks.

    Fields are those that the last version block names. A record that is cut
    short or has no length is an error.
    """
    at, names = 0, []
    while True:
        while data[at:at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(data):
            return
        end = data.find(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        length = line.rpartition(" ")[2]
        if end < 0 or not length.isdigit() or end + 1 + int(length) > len(data):
            raise ValueError(f"broken ARC record at byte {at}: {line[:200]!r}")
        block = data[end + 1:end + 1 + int(length)]
        if line.startswith("filedesc://") and _VERSION.match(block):
            names = block.decode("utf-8", "replace").splitlines()[1].lower().split(" ")
        elif not names:
            raise ValueError("an ARC file must begin with a version block")
        else:  # only the address may hold spaces
            yield at, dict(zip(names, line.rsplit(" ", len(names) - 1))), block
        at = end + 1 + int(length)


def _captures(name: str, data: bytes) -> Iterator[tuple]:
    """What WARC needs to know about each ARC record, and its block."""
    for offset, fields, block in arc_records(data):
        http = block.startswith(b"HTTP/")
        head = block.find(b"\r\n\r\n") + 4 if http else 0
        head = len(block) if http and head == 3 else head
        payload = memoryview(block)[head:]
        date = re.sub(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"\1-\2-\3T\4:\5:\6Z", fields["archive-date"])
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}", fields["url"], fields["ip-address"], date,
               http, head, len(payload), sha1(payload).hexdigest(), block)


def _warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def convert(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write a WARC record for every record of the ARC files below ``arc_path``.

    Of captures with equal payloads of ``MIN_REVISIT_BYTES`` or more, the newest
    is kept in full. Captures that aren't HTTP responses become resource records.
    """
    known = f"{new_work_dir(spark, 'archives')}/captures"
    _read_archives(spark, arc_path, lambda name, data: (c[:-1] for c in _captures(name, data)), _CAPTURE).write.parquet(known)
    same = spark.read.parquet(known).filter((F.col("payload_bytes") >= MIN_REVISIT_BYTES) & F.col("http"))
    newest = (same.groupBy("payload_digest").agg(F.max(F.struct("date", "record_id", "uri")).alias("kept"), F.count("*").alias("n"))
              .filter("n > 1").select("payload_digest", "kept"))
    # Joined back by the record's own id, so that a payload with very many copies is no hot key.
    revisits = same.join(newest, "payload_digest").filter("record_id <> kept.record_id").select(
        "record_id", F.struct("kept.record_id", "kept.date", "kept.uri").alias("kept"))
    captures = _read_archives(spark, arc_path, _captures, f"{_CAPTURE}, block binary").join(revisits, "record_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc(**row) for row in batch.to_pylist()], pa.binary())], ["record"])

    def warc(record_id, uri, ip, date, http, payload_at, payload_bytes, payload_digest, block, kept) -> bytes:
        fields = {
            "WARC-Type": "revisit" if kept else "response" if http else "resource", "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date, "WARC-Target-URI": uri, "WARC-IP-Address": ip,
            "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(payload_digest)).decode()}", "X-Payload-Length": payload_bytes,
            "Content-Type": "application/http; msgtype=response" if http else "application/octet-stream"}
        if kept:
            fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{kept['record_id']}>",
                       "WARC-Refers-To-Target-URI": kept["uri"], "WARC-Refers-To-Date": kept["date"]}
        return _warc_record(fields, block[:payload_at] if kept else block)

    def opening(count: int) -> bytes:
        return _warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                             "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"},
                            b"format: WARC File Format 1.1\r\n")

    write_archives(captures.mapInArrow(run, "record binary"), warc_path, opening, "\r\n")


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of every record."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or length < 0 or data[end + 4 + length:end + 8 + length] != b"\r\n\r\n":
            raise ValueError(f"broken WARC record at byte {at}")
        yield fields, data[end + 4:end + 4 + length]
        at = end + 8 + length


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_type, record_id, uri, date, payload_bytes, payload_digest, refers_to, refers_to_date, payload)
    of all captures below ``path``; digests in hexadecimal, ``payload`` null for revisits.

    A stored payload that doesn't match its digest is an error.
    """
    def parse(name: str, data: bytes) -> Iterator[tuple]:
        for fields, block in warc_records(data):
            kind = fields["warc-type"]
            if kind == "warcinfo":
                continue
            payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2] if kind == "response" else block
            encoded = fields["warc-payload-digest"].removeprefix("sha1:")
            if payload is not None and b32encode(sha1(payload).digest()).decode() != encoded:
                raise ValueError(f"{fields['warc-record-id']} in {name} doesn't match its digest")
            yield (kind, fields["warc-record-id"].strip("<>"), fields.get("warc-target-uri"), fields["warc-date"],
                   int(fields["x-payload-length"]), b32decode(encoded).hex(), fields.get("warc-refers-to", "").strip("<>") or None,
                   fields.get("warc-refers-to-date"), payload)

    return _read_archives(spark, path, parse, "record_type string, record_id string, uri string, date string, payload_bytes long, "
                          "payload_digest string, refers_to string, refers_to_date string, payload binary")
