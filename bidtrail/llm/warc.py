"""Write pages to WARC files with payload deduplication, and read arbitrary WARC files, including corrupt ones."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidtrail.llm import storage
from bidtrail.llm.batches import map_batches, sanitize_utf8
from bidtrail.llm.warc_format import CorruptRange, Record, encode_record, scan_records
from bidtrail.operators.keyed import lookup_join
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import materialize

QUARANTINED = "quarantined"

_ENTRY_SCHEMA = """
    file string, start long, end long, record_type string, problem string, record_id string, date string, url string,
    page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary
"""
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\ncontent-length: *(\d{1,18})\b", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    gzip_level: int = 4,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one gzip member and record per page to a new ``folder``; return ``file``, ``n_records``, ``n_bytes``.

    The payload is the UTF-8 encoded page, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the lowest integer ``key`` become response records and the rest become revisit records.
    Null keys sort last, and a null key or URL is omitted from the record. Whitespace and control characters in URLs
    are percent-encoded to prevent header injection.

    All records use ``date``, which defaults to the current time. Each task writes one file, so retries are
    idempotent and Spark's partition sizes determine the file sizes.
    """
    spark = pages.sparkSession
    folder = Folder(spark, folder).uri
    storage.create_output_folder(folder)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    df = pages.select(
        F.col(key).cast("long"), sanitize_utf8(url), sanitize_utf8(html).cast("binary")
    )
    df = df.toDF("page_id", "url", "payload").withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    # The lookup holds only duplicate payloads. Spark broadcasts it if small, and otherwise splits skewed digests.
    duplicates_df = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    df = lookup_join(
        df, materialize(duplicates_df.drop("copies"), "repeated-payloads"), ["digest"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page_record(page, timestamp)
            for batch in batches
            for page in batch.to_pylist()
        )
        members = (zlib.compress(record, gzip_level, wbits=31) for record in records)
        if first := next(members, None):
            yield _write_file(
                f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz",
                chain([first], members),
            )

    return materialize(
        map_batches(df, write_partition, "file string, n_records long, n_bytes long"),
        "archives",
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    with_payload: bool = True,
    max_record_bytes: int = 1 << 28,
) -> DataFrame:
    """Read records and corrupt byte ranges from the WARC files at ``path``, uncompressed or gzipped per record.

    Every row has a ``file`` and ``start`` and ``end`` byte offsets. A corrupt range has ``record_type`` quarantined
    and a ``problem``. A record has ``record_id``, ``date``, ``url``, ``payload`` (if requested), ``payload_bytes``
    and ``payload_digest`` (hex SHA-256). A revisit has no payload; its length and digest are the values it declares
    for the original, or null. ``page_id`` and ``refers_to`` are set for archives written by ``write_warc``.

    Each file is streamed by a single task, one record at a time. Records or gzip members larger than
    ``max_record_bytes`` are quarantined so that a decompression bomb cannot crash the executor.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            with storage.open_random_access(file) as stream:
                for entry in scan_records(stream, max_record_bytes):
                    rows.append(
                        dict(
                            _entry_to_row(entry, with_payload),
                            file=file,
                            start=entry.start,
                            end=entry.end,
                        )
                    )
                    n_bytes += 1024 + len(rows[-1].get("payload") or b"")
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # With the content column pruned, Spark only lists the files and assigns them to tasks by size.
    entries_df = map_batches(
        spark.read.format("binaryFile").load(path).select("path"),
        read_files,
        _ENTRY_SCHEMA,
    )
    return entries_df if with_payload else entries_df.drop("payload")


def _encode_page_record(page: dict[str, Any], timestamp: str) -> bytes:
    digest = page["digest"].hex()
    http_headers = _HTTP_HEAD.format(len(page["payload"])).encode()
    is_revisit = page["first_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
        )
        or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": page["page_id"],
    }
    if not is_revisit:
        return encode_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(page["first_id"], digest, timestamp),
        "X-Refers-To-Page-ID": page["first_id"],
    }
    return encode_record({**fields, **revisit_fields}, http_headers)


def _make_record_id(page_id: int | None, digest: str, timestamp: str) -> str:
    """Build a deterministic record ID, so revisits can derive the original's ID and retries produce the same one."""
    return f"<{uuid5(NAMESPACE_URL, f'{timestamp}/{page_id}/{digest}').urn}>"


def _write_file(path: str, members: Iterator[bytes]) -> pa.RecordBatch:
    n_records = n_bytes = 0
    with storage.create(path) as stream:
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
    return pa.record_batch(
        {"file": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _entry_to_row(entry: Record | CorruptRange, with_payload: bool) -> dict[str, Any]:
    if isinstance(entry, CorruptRange):
        return {"record_type": QUARANTINED, "problem": entry.problem}
    fields = entry.fields
    http_headers = b""
    payload = entry.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = entry.block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
        )
        payload = None
        n_bytes = length_match and int(length_match[1])
        digest = digest_match and digest_match[1]
    else:
        n_bytes = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("x-page-id", "")),
        "refers_to": _parse_long(fields.get("x-refers-to-page-id", "")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
