"""Convert legacy ARC web archives to WARC files, and read WARC files back.

An ARC file opens with a version block that names the fields of its header
lines; version 2 has twice as many as version 1. Each record is one header line
and as many bytes as that line declares. WARC wants more than ARC holds, so the
converter makes up the rest the same way on every run: record identifiers from a
record's place in its source, timestamps from the 14-digit dates, record types
from scheme and content, and digests from the payload.

A payload is stored once. Of records with equal payloads the one with the
smallest source key is a ``response``; the others are ``revisit`` records that
refer to it and keep only their HTTP header.

WARC files are written by Spark's text sink, which passes bytes through as they
are, with the blank lines between records as its line separator. Reading goes by
declared lengths, so payloads may hold anything, that separator included.

Odd rows: null or empty archives hold no records; a record cut off by the end of
its file keeps the bytes that are there; header lines with too few fields end
their file; archives with equal keys and payloads are all responses if their key
is the smallest; a null key is never the smallest unless there is no other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.batches import slices
from ferry.llm.saved import saved

#: Fields of a header line by ARC version, where the version block doesn't name them.
FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
RECORD_END = "\r\n\r\n"


class ArcRecord(NamedTuple):
    """One record: the header line's fields by lower-case name, and the declared bytes."""

    fields: dict[str, str]
    body: bytes


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file, without its version block."""
    names = FIELDS["1"].lower().split()
    at = 0
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            return
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        at = end + 1
        if not line:  # the newline between records
            continue
        # The version block has a header line of version 1 form. Only a URL may hold spaces, and it comes first.
        opening = line.startswith("filedesc:")
        expected = FIELDS["1"].lower().split() if opening else names
        values = line.rsplit(" ", len(expected) - 1)
        if len(values) < len(expected) or not values[-1].isdecimal():
            return
        body = data[at : at + int(values[-1])]
        at += int(values[-1])
        if opening:
            lines = body.decode("utf-8", "replace").split("\n")
            named = lines[1].lower().split() if len(lines) > 1 else []
            names = named if named[-1:] == ["archive-length"] else FIELDS[lines[0][:1] if lines[0][:1] in FIELDS else "1"].lower().split()
            continue
        yield ArcRecord(dict(zip(expected, values)), body)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record_id(key: object, record_no: int) -> str:
    """An identifier that depends on a record's place in its source alone."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{record_no}')}"


def _timestamp(date: str) -> str:
    """``yyyyMMddHHmmss``, possibly shortened, as an ISO timestamp."""
    d = (date if date.isdecimal() else "")[:14]
    d += "19700101000000"[len(d) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


PARSED = (
    "key long, record_no int, uri string, ip string, date string, type string, content_type string,"
    " http_header binary, payload binary, payload_digest string"
)


def _arrow_schema(columns: str) -> pa.Schema:
    """An Arrow schema for columns given as in SQL."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in columns.split(","))])


#: Rows and bytes after which a worker hands on what it has parsed.
BATCH_ROWS = 500
BATCH_BYTES = 16 << 20


def _handed_on(rows: Iterable[tuple], schema: pa.Schema, sized: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches that stay small even if the values of the column ``sized`` are large."""
    at, held, size = schema.get_field_index(sized), [], 0
    to_batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
    for row in rows:
        held.append(row)
        size += len(row[at] or b"")
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield to_batch()
            held, size = [], 0
    if held:
        yield to_batch()


def _parsed(key: int | None, content: bytes) -> Iterator[tuple]:
    for number, (fields, body) in enumerate(parse_arc(content)):
        web = fields["url"].lower().startswith(("http:", "https:"))
        cut = body.find(b"\r\n\r\n") + 4 if web and body.startswith(b"HTTP/") else 0
        header, payload = (body[:cut], body[cut:]) if cut > 3 else (b"", body)
        kind = "response" if header else "resource"
        made = (key, number, fields["url"], fields["ip-address"], _timestamp(fields["archive-date"]), kind)
        yield *made, fields["content-type"], header, payload, digest(payload)


def parse_archives(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as (key, content), one row each, with what WARC adds to them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((key.as_py(), content.as_py() or b"") for batch in batches for key, content in zip(batch.column(0), batch.column(1)))
        return _handed_on((row for file in files for row in _parsed(*file)), _arrow_schema(PARSED), "payload")

    return archives.select("key", "content").mapInArrow(parse, PARSED)


def _warc_record(r: dict) -> bytes:
    """A parsed record with ``first``, the place of its payload if that is elsewhere, in WARC form without closing blank lines."""
    first = r["first"]
    web = bool(r["http_header"])
    block = r["http_header"] + (r["payload"] or b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first else r['type']}",
        f"WARC-Record-ID: <{record_id(r['key'], r['record_no'])}>",
        f"WARC-Date: {r['date']}",
        f"WARC-Target-URI: {r['uri']}",
        f"WARC-IP-Address: {r['ip']}",
        f"WARC-Payload-Digest: sha1:{r['payload_digest']}",
        f"Content-Type: {'application/http; msgtype=response' if web else r['content_type']}",
        f"Content-Length: {len(block)}",
        f"Payload-Length: {r['payload_bytes']}",
    ]
    if r["key"] is not None:
        lines.append(f"Source-Key: {r['key']}")
    if first:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{record_id(first['key'], first['record_no'])}>",
            f"Refers-To-Source-Key: {first['key']}",
        ]
    return "\r\n".join([*lines, "", ""]).encode("utf-8") + block


def write_warc(records: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write parsed records as gzipped WARC files to the new folder ``path``.

    Payloads of fewer than ``min_revisit_bytes`` are always stored themselves. A file holds
    about as many bytes as Spark's advisory partition size, or one larger record.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for part in slices([batch], 20) for record in part.to_pylist())
        return _handed_on(((_warc_record(record),) for record in records), _arrow_schema("record binary"), "record")

    place = F.struct(F.col("key").isNull().alias("unknown"), "key", "record_no")
    long_enough = F.length("payload") >= min_revisit_bytes
    firsts = (
        records.where(long_enough)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Saved first: Spark then knows their size, and splits the copies of a common payload over tasks.
    firsts = saved(firsts)
    matched = records.join(firsts, (F.col("payload_digest") == F.col("_digest")) & long_enough, "left").drop("_digest")
    # A repeated source row counts as its own first.
    same_key = F.col("first.key").eqNullSafe(F.col("key"))
    matched = matched.withColumn("first", F.when(~same_key | (F.col("first.record_no") != F.col("record_no")), F.col("first")))
    # Evens out the files' sizes. A revisit needs its payload's length only.
    matched = matched.withColumn("payload_bytes", F.length("payload")).withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))
    (
        matched.hint("rebalance", "key", "record_no")
        .mapInArrow(make, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .text(path)
    )


READ = (
    "record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes long,"
    " key long, refers_to long, payload binary"
)


def _header(lines: str) -> dict[str, str]:
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines.split("\r\n"))}


def parse_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an unpacked WARC file, read one by one."""
    while line := file.readline():
        lines = []
        while line not in (b"\r\n", b""):
            lines.append(line)
            line = file.readline()
        fields = _header(b"".join(lines).decode("utf-8").removesuffix("\r\n"))
        yield fields, file.read(int(fields["content-length"]))
        file.read(len(RECORD_END))


def _as_read(fields: dict[str, str], block: bytes) -> tuple:
    web = fields["content-type"].startswith("application/http")
    payload = block[block.find(b"\r\n\r\n") + 4 :] if web else block
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["warc-type"] == "revisit"
    return (
        *(fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"], fields["warc-date"]),
        fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
        *(number("payload-length") if revisit else len(payload), number("source-key"), number("refers-to-source-key")),
        None if revisit else payload,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzipped WARC files in ``path``. ``payload`` is null for revisits."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (gzip.open(io.BytesIO(content.as_py())) for batch in batches for content in batch.column(0))
        return _handed_on((_as_read(*record) for file in files for record in parse_warc(file)), _arrow_schema(READ), "payload")

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, READ)
