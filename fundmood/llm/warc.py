"""Read and write WARC archives (ISO 28500), deduplicating payloads with revisit records.

Only headers are shuffled by payload digest. Payloads go directly from the scan to the archive, and
are omitted when another record already stores them. All I/O uses Spark's built-in reader and
writer, so any file system is supported and task retries do not produce duplicate output.

A capture has a ``page_id``, ``url``, ``captured_at`` (ISO 8601 string), ``http_head`` and
``payload`` (both binary).
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmood.functions.text import null_to_empty
from fundmood.operators.lookup import SparseLookup

# Below this size, the revisit headers would take more space than the payload they replace.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000

RECORD_SCHEMA = """
    record_id string, record_type string, page_id long, url string, captured_at string,
    payload_digest string, payload_bytes long, refers_to_id string, http_head binary, payload binary
"""

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 * 2**20


def captures_of_pages(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id, url, html`` rows to UTF-8 response captures. Null HTML becomes empty."""
    payload = null_to_empty("html").cast("binary")
    timestamp = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    return pages.select(
        "page_id",
        "url",
        F.lit(timestamp).alias("captured_at"),
        F.format_string(_HTML_HEAD, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per capture to a new directory of gzipped WARC files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the smallest
    ``page_id`` is written as the response and the rest as revisits. Null IDs sort last, and ties
    are broken by ascending capture time, then URL. Rows that match on all of these share a record
    ID and are each written. Null headers are omitted, and extra columns are ignored.
    """
    records = captures.select("page_id", "url", "captured_at", "http_head", "payload")
    records = records.withColumns(
        {c: F.coalesce(c, F.lit(b"")) for c in ("http_head", "payload")}
    )
    records = records.withColumn("digest", F.sha2("payload", 256))
    records = records.withColumn("record_id", _record_id())

    sort_keys = F.isnull("page_id").alias("last"), "page_id", "captured_at", "url"
    header = F.struct(*sort_keys, "record_id")
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(header).alias("original"), F.count("*").alias("captures"))
        .where(F.col("captures") > 1)
        .drop("captures")
    )
    joined = SparseLookup(originals, "digest").join_onto(
        records, spread_by="page_id", how="left"
    )
    writer = joined.select(_serialize_record()).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="gzip", lineSep=2 * _CRLF)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from plain or gzipped WARC files as ``RECORD_SCHEMA``.

    ``payload_digest`` is prefixed with its algorithm. The read fails on a truncated record or a
    payload that does not match its declared SHA-256. Each task keeps one file, still compressed,
    and a few megabytes of parsed records in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            for headers, block in _split_records(_open_archive(content)):
                if headers.get("warc-type") in ("response", "revisit"):
                    rows.append(_parse_record(headers, block, with_payloads))
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse_batches, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload``, ``payload_bytes`` and ``refers_to`` from its response.

    ``refers_to`` is the smallest ``page_id`` among the responses with the revisit's digest. All
    three columns are null for a revisit with no matching response in ``records``.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisit_digests = records.where(is_revisit).select("payload_digest").distinct()
    digest_lookup = SparseLookup(revisit_digests, "payload_digest")
    responses = digest_lookup.join_onto(
        records.where(~is_revisit), "record_id", "left_semi"
    )
    candidate = F.struct(
        F.isnull("page_id").alias("last"), "page_id", "payload_bytes", "payload"
    )
    originals = responses.groupBy("payload_digest").agg(
        F.min(candidate).alias("original")
    )

    joined = SparseLookup(originals, "payload_digest").join_onto(
        records, "record_id", "left"
    )
    resolved_cols = {
        "payload": F.coalesce("payload", "original.payload"),
        "payload_bytes": F.coalesce("payload_bytes", "original.payload_bytes"),
        "refers_to": F.when(is_revisit, F.col("original.page_id")),
    }
    return joined.withColumns(resolved_cols).drop("original")


def deduplicate_archives(
    spark: SparkSession, source_path: str, target_path: str
) -> None:
    """Rewrite WARC archives with regenerated headers and deduplicated payloads.

    Fails if a revisit has no matching response, since its payload cannot be recovered.
    """
    records = resolve_revisits(read_archives(spark, source_path))
    error = F.raise_error(
        F.concat(F.lit("no response for revisit "), null_to_empty("record_id"))
    )
    write_archives(
        records.withColumn("payload", F.coalesce("payload", error)), target_path
    )


def _record_id() -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    key_hash = F.sha2(
        F.to_json(F.struct("page_id", "url", "captured_at", "digest")), 256
    )
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(key_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _encode_uri(url: Column) -> Column:
    """Percent-encode line breaks, tabs and spaces so the URL stays a single header value."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _serialize_record() -> Column:
    """Serialize a record without its two trailing CRLFs. The string cast preserves all bytes."""
    is_revisit = F.col("original.record_id") != F.col("record_id")
    original = F.when(is_revisit, F.col("original"))
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("captured_at"),
        "WARC-Target-URI": _encode_uri(F.col("url")),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": original["captured_at"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    )
    warc_header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *header_lines, F.lit(_CRLF))
    return F.concat(warc_header.cast("binary"), block).cast("string")


def _open_archive(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return (
        io.BufferedReader(gzip.open(stream))
        if content.startswith(_GZIP_MAGIC)
        else stream
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and content block."""
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {first_line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.lstrip(" \t")
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"WARC record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def _parse_record(
    headers: dict[str, str], block: bytes, with_payload: bool
) -> dict[str, object]:
    http_head, separator, payload = block.partition(b"\r\n\r\n")
    if not block.startswith(b"HTTP/"):
        http_head, separator, payload = b"", b"", block
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to_id": headers.get("warc-refers-to"),
        "http_head": http_head + separator,
    }
    if record["record_type"] == "revisit":
        return record

    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    expected = record["payload_digest"] or digest
    if (
        expected.startswith("sha256:")
        and len(expected) == len(digest)
        and expected.lower() != digest
    ):
        raise ValueError(f"the payload of WARC record {record['record_id']} is damaged")
    payload_fields = {
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
    return {**record, **payload_fields, "payload_digest": expected}
