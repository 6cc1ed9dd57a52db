"""Conversion of legacy ARC web archives to WARC, with revisits for repeated payloads.

An ARC file opens with a version block that names the fields of its record lines:
five in version 1, ten in version 2.  Each record is one such line, then as many
bytes as the line's last field declares.  WARC needs more than ARC holds, so record
ids, timestamps, types and digests are made from what is there, the same on every run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horimetro.sources.store import stage

FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
# Shorter payloads are always stored: a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the URL namespace of RFC 4122
_RECORDS = (
    "record_id string, target_uri string, date string, ip string, content_type string, http_header binary, "
    "payload binary, payload_bytes long, payload_digest string"
)


class ArchiveError(ValueError):
    """The bytes are not an ARC file, or a record is cut short."""


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of each record after the version block."""
    line_end = content.find(b"\n")
    opening = content[:line_end].decode("utf-8", "replace").split(" ")
    if not opening[0].startswith("filedesc://"):
        raise ArchiveError("an ARC file starts with a filedesc:// line")
    version = content[line_end + 1 : line_end + 1 + int(opening[-1])].decode("utf-8", "replace")[:1]
    if version not in FIELDS:
        raise ArchiveError(f"unknown ARC version {version!r}")
    fields = FIELDS[version]
    at = line_end + 1 + int(opening[-1])
    while at < len(content):
        if content[at] in b"\r\n":  # records are separated by line ends
            at += 1
            continue
        line_end = content.find(b"\n", at)
        values = content[at : line_end if line_end >= 0 else len(content)].decode("utf-8", "replace").strip().split(" ")
        if line_end < 0 or len(values) != len(fields) or not values[-1].isdigit():
            raise ArchiveError(f"bad record line at byte {at}")
        header = dict(zip(fields, values, strict=True))
        body = content[line_end + 1 : line_end + 1 + int(header["length"])]
        if len(body) < int(header["length"]):
            raise ArchiveError(f"record at byte {at} is cut short")
        yield header, body
        at = line_end + 1 + len(body)


def _timestamp(value: str) -> str:
    """ISO 8601 form of an ARC date of 8 to 14 digits; unreadable dates become the epoch."""
    try:
        return dt.datetime.strptime(value[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def convert(archives: DataFrame, name: str = "name", content: str = "content") -> DataFrame:
    """One row per record of the ARC files in ``archives``, ready for :func:`write_warc`.

    An HTTP header at the start of a body is told apart from the payload, which the
    digest covers.  Null content has no records; damaged files raise :class:`ArchiveError`.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[f.split()[1]]) for f in _RECORDS.split(", ")])
        for batch in batches:
            for archive, data in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for number, (head, body) in enumerate(arc_records(data.as_py()) if data.is_valid else ()):
                    http, payload = b"", body
                    if body.startswith(b"HTTP/"):
                        cut = body.find(b"\r\n\r\n") + 4
                        http, payload = (body[:cut], body[cut:]) if cut > 3 else (body, b"")
                    record = uuid.uuid5(_NAMESPACE, f"{archive.as_py()} {number} {head['url']} {head['date']}")
                    rows.append(
                        {
                            "record_id": f"<urn:uuid:{record}>",
                            "target_uri": head["url"],
                            "date": _timestamp(head["date"]),
                            "ip": head["ip"],
                            "content_type": head["content_type"],
                            "http_header": http,
                            "payload": payload,
                            "payload_bytes": len(payload),
                            "payload_digest": hashlib.sha256(payload).hexdigest(),
                        }
                    )
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select(name, content).mapInArrow(records, _RECORDS)


def with_revisits(records: DataFrame, order: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Make every record whose payload another one holds a revisit of the first by ``order``.

    Adds ``record_type`` and, for revisits, ``refers_to_id`` and ``refers_to_uri``.
    ``order`` must be unique among records with equal payloads.  Only payloads that
    occur more than once are joined back, one row for each, so a payload that a
    third of all records share is a skewed join that Spark can split.
    """
    first = (
        records.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.count("*").alias("n"), F.min(F.struct(order.alias("place"), "record_id", "target_uri")).alias("first"))
        .where("n > 1")
        .select("payload_digest", F.col("first.record_id").alias("_id"), F.col("first.target_uri").alias("_uri"))
    )
    again = F.col("_id").isNotNull() & (F.col("_id") != F.col("record_id"))
    return (
        records.join(stage(first, "repeated-payloads"), "payload_digest", "left")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to_id", F.when(again, F.col("_id")))
        .withColumn("refers_to_uri", F.when(again, F.col("_uri")))
        .drop("_id", "_uri")
    )


def record_mark(batch: str) -> str:
    """How every record of one written batch begins; the random id keeps it out of all payloads."""
    return f"WARC/1.1\r\nWARC-Batch-ID: <urn:uuid:{batch}>\r\n"


def write_warc(records: DataFrame, folder: str) -> str:
    """Write gzipped WARC files to the new ``folder`` and return the batch id that reads them back."""
    batch = str(uuid.uuid4())
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))

    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    head = F.concat(
        F.lit(record_mark(batch)),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("WARC-Payload-Length", F.col("payload_bytes")),
        field("WARC-Refers-To", F.col("refers_to_id")),
        field("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Type", F.when(F.length("http_header") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    # Casting bytes to text keeps them as they are, and the line separator is what ends a WARC record.
    whole = F.concat(head.cast("binary"), block).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
    return batch


def read_warc(spark: SparkSession, folder: str, batch: str) -> DataFrame:
    """Records that :func:`write_warc` wrote: ``fields`` (header names to values) and ``payload``.

    Records are streamed, however large the files.  The payload of a revisit is empty.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for got in batches:
            fields, payloads = [], []
            for raw in got.column(0).to_pylist():
                head, _, rest = raw.partition(b"\r\n\r\n")
                values = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                block = rest[: int(values["Content-Length"])]
                if len(block) < int(values["Content-Length"]):
                    raise ArchiveError(f"record {values['WARC-Record-ID']} is cut short")
                if values["Content-Type"].startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                fields.append(list(values.items()))
                payloads.append(block)
            yield pa.RecordBatch.from_arrays(
                [pa.array(fields, pa.map_(pa.string(), pa.string())), pa.array(payloads, pa.binary())], ["fields", "payload"]
            )

    pieces = spark.read.option("lineSep", record_mark(batch)).text(folder).where(F.length("value") > 0)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, "fields map<string,string>, payload binary")

