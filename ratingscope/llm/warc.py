"""Web archives: writing WARC 1.1 files, reading them back, and joining a capture's records.

A capture is stored as several records: what was asked (request), what came
back (response, or revisit when the same payload is already archived) and what
the crawler noted (metadata).  The request and the metadata name the response
in ``WARC-Concurrent-To``; ``assemble_captures`` joins them to one nested row.

Records are columns: ``record_id``, ``record_type``, ``target_uri``, ``date``,
``concurrent_to``, ``refers_to``, ``payload_digest`` (hex SHA-1), ``http_head``
(request or status line and HTTP headers, CRLF after each line) and
``payload`` (binary).  Null fields are left out of the record's header.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORDS_PER_FILE = 1_500
READ_SCHEMA = ("record_id string, record_type string, target_uri string, date string, concurrent_to string, "
               "refers_to string, payload_digest string, http_head string, payload_bytes long, payload binary")


def mark_revisits(captures: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``key`` keeps its payload (null ``refers_to``) and the
    others refer to it.  Only keys and digests are shuffled to decide this.
    A null payload counts as empty.
    """
    content = F.coalesce(F.col(payload), F.lit(b""))
    captures = captures.withColumn("payload_digest", F.sha1(content))
    large = captures.filter(F.length(content) >= least_bytes).select(F.col(key).alias("_key"), "payload_digest")
    kept = large.groupBy("payload_digest").agg(F.max("_key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    repeats = large.join(kept, "payload_digest").filter("_key < refers_to").select("_key", "refers_to").distinct()
    return captures.join(repeats, F.col(key) == F.col("_key"), "left").drop("_key")


def _field(name: str, value: Column) -> Column:
    value = F.regexp_replace(value, r"[\r\n]+", " ")  # a line break would end the field
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))).otherwise("")


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records as gzip-compressed WARC files into the new folder.

    A revisit holds its HTTP head and the payload's digest, not the payload.
    """
    stored = F.when(F.col("record_type") != "revisit", F.coalesce("payload", F.lit(b""))).otherwise(F.lit(b""))
    head = F.when(F.col("http_head").isNotNull(), F.concat("http_head", F.lit(CRLF))).otherwise("")
    block = F.concat(F.encode(head, "UTF-8"), stored)
    media = F.when(F.col("record_type") == "metadata", "application/warc-fields").otherwise("application/http")
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.col("record_type")), _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")), _field("WARC-Target-URI", F.col("target_uri")),
        _field("WARC-Concurrent-To", F.concat(F.lit("<"), "concurrent_to", F.lit(">"))),
        _field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _field("WARC-Profile", F.when(F.col("record_type") == "revisit",
                                      "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("Content-Type", media), _field("Content-Length", F.length(block).cast("string")), F.lit(CRLF))
    # Two line breaks end a record, so the text writer's line separator completes it.
    whole = F.concat(F.encode(header, "UTF-8"), block).cast("string").alias("value")
    (records.select(whole).write.mode("errorifexists").option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _plain(content: bytes) -> bytes:
    """The content of all gzip members, one behind the other."""
    parts, rest = [], content
    while rest:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(rest))
        rest = member.unused_data
    return b"".join(parts)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one uncompressed WARC file, by their Content-Length."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        block, head = data[start:at], None
        if fields.get("content-type", "").startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            head = top.decode("utf-8", "replace") + CRLF
        digest, kind, size = fields.get("warc-payload-digest"), fields["warc-type"], len(block)
        if kind == "revisit":  # the payload lies elsewhere; its length is in the HTTP headers
            sizes = [x.partition(":")[2] for x in head.split(CRLF) if x.lower().startswith("content-length:")]
            size = int(sizes[0]) if sizes else None
        elif kind == "response":
            digest = f"sha1:{hashlib.sha1(block).hexdigest()}"
        inner = lambda name: fields[name].strip("<>") if name in fields else None
        yield {
            "record_id": inner("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"), "concurrent_to": inner("warc-concurrent-to"),
            "refers_to": inner("warc-refers-to"), "payload_digest": digest.partition(":")[2] if digest else None,
            "http_head": head, "payload_bytes": size, "payload": block,
        }


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files of a folder (gzip-compressed).

    The digest of a response is computed from the payload that was read; that
    of a revisit is the one it states.  ``with_payload=False`` leaves payloads
    null, for work on lengths and digests.
    """
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string())
                        for n, t in (x.split() for x in READ_SCHEMA.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in parse_records(_plain(content.as_py())):
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parse, READ_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture`` with its ``requests`` and ``metadata`` records.

    Records join through ``concurrent_to``; a request or metadata record whose
    response is missing is left out, and a capture without them has null lists.
    A record stored twice counts once, as archives that were copied repeat records.
    """
    fields = F.struct("record_id", "target_uri", "date", "http_head", "payload")
    captures = records.filter("record_type in ('response', 'revisit')").dropDuplicates(["record_id"])
    around = (records.filter("record_type in ('request', 'metadata') and concurrent_to is not null")
              .groupBy("concurrent_to")
              .agg(F.array_sort(F.collect_set(F.when(F.col("record_type") == "request", fields))).alias("requests"),
                   F.array_sort(F.collect_set(F.when(F.col("record_type") == "metadata", fields))).alias("metadata"))
              .withColumnRenamed("concurrent_to", "_capture"))
    capture = F.struct(*[c for c in records.columns if c != "concurrent_to"]).alias("capture")
    return captures.join(around, F.col("record_id") == F.col("_capture"), "left").select(capture, "requests", "metadata")
