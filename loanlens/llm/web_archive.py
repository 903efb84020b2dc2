"""Converts ARC web archives to WARC, and reads both.

An ARC file begins with a block that names its version, which says what fields the header line of each
record has. A header ends with the length of the record's content; records are found by these lengths
alone, so a page may hold any text. The WARC records keep the captured headers and pages and get the
identifiers, times, types and digests that ARC lacks. A page captured before becomes a revisit.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

# Header fields of the ARC versions, in their order.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
CAPTURE = "file string, position bigint, url string, ip string, captured string, type string, http binary, payload binary, payload_digest string"
ROWS, BATCH_BYTES = 500, 8 << 20
LONGEST_HEADER = 1 << 16


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their closing blank line, and the payload; all is payload without headers."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def _header(data: bytes, at: int, fields: tuple[str, ...] | None) -> int:
    """Where the header line at `at` ends. An address may hold line breaks, so the line must have all fields."""
    line = re.compile(rb"(?s).* \d+" if fields is None else rb"(?s).+ \S+ \d{4,14}(?: \S+){%d} \d+" % (len(fields) - 4))
    end = data.find(b"\n", at)
    while end >= 0 and end - at < LONGEST_HEADER:
        if line.fullmatch(data, at, end):
            return end
        end = data.find(b"\n", end + 1)
    raise ValueError(f"no record begins at byte {at}")


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, content) of each record after the version block."""
    at, fields = 0, None
    while at < len(data):
        if data[at:at + 1] == b"\n":
            at += 1
            continue
        end = _header(data, at, fields)
        line = data[at:end].decode("utf-8", "replace")
        length = int(line.rsplit(" ", 1)[1])
        content = data[end + 1:end + 1 + length]
        if len(content) < length:
            raise ValueError(f"the record at byte {at} is cut short")
        if fields is None:
            fields = ARC_FIELDS[content.split(b" ", 1)[0].decode()]
        else:
            yield at, dict(zip(fields, line.rsplit(" ", len(fields) - 1))), content
        at = end + 1 + length


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by their names in lower case, content) of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = re.sub("\r\n[ \t]+", " ", data[at:end].decode("utf-8", "replace")).split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        yield fields, data[end + 4:end + 4 + length]
        at = end + 8 + length


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes))
        if len(held) >= ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _files(parse, schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, data in zip(batch.column(0), batch.column(1)):
                data = data.as_py()
                yield from parse(path.as_py(), gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data)

    return lambda batches: _batches(rows(batches), schema)


def _capture(path: str, data: bytes) -> Iterator[tuple]:
    for at, f, content in arc_records(data):
        http, payload = split_http(content)
        t = f["date"].ljust(14, "0")
        yield (path, at, f["url"], f["ip"], f"{t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:14]}Z", f["type"], http, payload, digest(payload))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the ARC files of a folder, plain or gzip-compressed; each file is read by one task."""
    text, data = pa.string(), pa.binary()
    schema = pa.schema([("file", text), ("position", pa.int64()), ("url", text), ("ip", text), ("captured", text), ("type", text),
                        ("http", data), ("payload", data), ("payload_digest", text)])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_files(_capture, schema), CAPTURE)


def _record(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    content = row["http"] + (b"" if revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{record_id(row['file'], row['position'])}>",
        "WARC-Date": row["captured"],
        "WARC-Target-URI": re.sub("[\r\n]", lambda c: f"%{ord(c[0]):02X}", row["url"]),
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{digest(content)}",
        "WARC-Payload-Length": str(len(row["payload"])),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:uuid:{record_id(row['refers_to']['file'], row['refers_to']['position'])}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response" if row["http"] else row["type"], "Content-Length": str(len(content))}
    # The text writer adds the last line feed.
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + content + b"\r\n\r"


def record_id(file: str, position: int) -> uuid.UUID:
    """The same for every conversion of the same archive."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{file.rsplit('/', 1)[-1]}#{position}")


def _to_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(((_record(r),) for b in batches for k in range(0, b.num_rows, ROWS) for r in b.slice(k, ROWS).to_pylist()),
                        pa.schema([("record", pa.binary())]))


def convert_arc(spark: SparkSession, source: str, target: str, order: Column, least_bytes: int = 0,
                records_per_file: int = 20_000) -> None:
    """Writes the captures in the ARC folder `source` as gzip-compressed WARC files to the new folder `target`.

    Of captures with equal payloads of at least `least_bytes` bytes, the first by `order` (an expression over the
    columns of `read_arc`; ties go by file and position) is a response, and the others are revisits that refer to
    it and leave the payload out. Files hold `records_per_file` records at most. Line breaks in addresses are escaped. Only digests are compared between files; pages stay where they were read unless
    there are too many revisits to send to every task.
    """
    place = F.struct(order.alias("order"), "file", "position")
    seen = stored(read_arc(spark, source).where(F.octet_length("payload") >= least_bytes)
                  .select("payload_digest", place.alias("place")), "digests")
    first = seen.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(seen.join(first, "payload_digest").where("place != first").select(
        "place.file", "place.position", F.struct("first.file", "first.position").alias("refers_to")), "revisits")
    records = read_arc(spark, source).join(revisits, ["file", "position"], "left").mapInArrow(_to_warc, "record binary")
    records.select(F.col("record").cast("string")).write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(target)


def _read(path: str, data: bytes) -> Iterator[tuple]:
    for f, content in warc_records(data):
        http, payload = split_http(content)
        yield (f.get("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"), f.get("warc-date"),
               f["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in f else None,
               int(f.get("warc-payload-length", len(payload))), f.get("warc-refers-to"), http, payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records in WARC files: one row each, with the HTTP headers apart.

    What a record's header doesn't say is null; a payload without a stated length has that of what is stored.
    """
    text, data = pa.string(), pa.binary()
    schema = pa.schema([("record_id", text), ("record_type", text), ("url", text), ("captured", text), ("payload_digest", text),
                        ("payload_bytes", pa.int64()), ("refers_to", text), ("http", data), ("payload", data)])
    ddl = ("record_id string, record_type string, url string, captured string, payload_digest string, payload_bytes bigint, "
           "refers_to string, http binary, payload binary")
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_files(_read, schema), ddl)
