"""Encode and parse WARC records (ISO 28500), with recovery from corrupt records."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode, b64encode
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
# Matches a line that is neither a field nor a continuation. In a valid header, the first such line is blank.
_MALFORMED_FIELD_PATTERN = re.compile(rb"\r\n(?![ \t])[^:\r\n]*+\r\n")
_REQUIRED_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 1 << 24
_STEP_BYTES, _BUFFER_BYTES = 1 << 13, 1 << 22


class Record(NamedTuple):
    """A valid record. ``start`` and ``end`` are the file offsets of the record or of its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A quarantined byte range, with the validation error found at its start."""

    start: int
    end: int
    problem: str


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's digest and length."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def scan_records(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield valid records and corrupt ranges that together cover the whole file. Field names are lowercased.

    After a validation error, the scan resumes at the next byte rather than at the record's declared end, and tries
    each gzip member and version line until one is valid. Adjacent corrupt records therefore merge into one range.
    """
    reader = _BufferedReader(file)
    position, corrupt_range = 0, None
    while position < reader.size:
        try:
            if reader.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                records = _read_gzip_member(reader, position, max_record_bytes)
            else:
                records = [_read_record(reader, position, max_record_bytes)]
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, reader.size, str(error)
            )
            position = reader.next_start(position + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        yield from records
        position, corrupt_range = records[-1].end, None
    if corrupt_range:
        yield corrupt_range


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _BufferedReader:
    """Buffered random-access reader that issues a few large reads to reduce requests to remote storage."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, position: int, length: int) -> bytes:
        """Read ``length`` bytes at ``position``, or fewer at the end of the file."""
        length = min(length, self.size - position)
        if length <= 0:
            return b""
        if not self._start <= position <= self._start + len(self._buffer) - length:
            read_size = min(max(length, _BUFFER_BYTES), self.size - position)
            self._start, self._buffer = position, self._file.read_at(
                read_size, position
            )
        return self._buffer[position - self._start : position - self._start + length]

    def next_start(self, position: int) -> int:
        """Return the offset of the next candidate gzip member or version line, or the file size if there is none."""
        for start in range(position, self.size, _STEP_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self.read(start, _STEP_BYTES + len("WARC/0.18\r\n"))
            ):
                return start + match.start()
        return self.size


def _read_gzip_member(
    reader: _BufferedReader, start: int, max_bytes: int
) -> list[Record]:
    """Read the records in the gzip member at ``start``. Decompression verifies the member's CRC and length."""
    decompressor, content, end = zlib.decompressobj(wbits=31), bytearray(), start
    while not decompressor.eof:
        compressed = reader.read(end, _STEP_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("larger than max_record_bytes")
        end += len(compressed) - len(decompressor.unused_data)
    member_reader = _BufferedReader(pa.BufferReader(content))
    records = [_read_record(member_reader, 0, max_bytes)]
    while records[-1].end < member_reader.size:
        records.append(_read_record(member_reader, records[-1].end, max_bytes))
    return [Record(start, end, record.fields, record.block) for record in records]


def _read_record(reader: _BufferedReader, start: int, max_bytes: int) -> Record:
    fields, block_start = _read_header(reader, start)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > reader.size:
        raise _CorruptRecordError("truncated record")
    if reader.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if length > max_bytes:
        raise _CorruptRecordError("larger than max_record_bytes")
    block = reader.read(block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, end, fields, block)


def _read_header(reader: _BufferedReader, start: int) -> tuple[dict[str, str], int]:
    """Parse the record header at ``start`` and return its fields and the offset of the content block."""
    buffer = reader.read(start, _STEP_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    while not (terminator := _MALFORMED_FIELD_PATTERN.search(buffer)):
        if start + len(buffer) == reader.size or len(buffer) >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("truncated record")
        buffer = reader.read(start, 2 * len(buffer))
    if terminator[0] != _BLANK_LINE:
        raise _CorruptRecordError("malformed header")
    fields, length = {}, terminator.start()
    # Unfold continuation lines, which start with whitespace.
    for line in re.sub(
        r"\r\n[ \t]+", " ", buffer[:length].decode(errors="replace")
    ).split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        # A duplicate required field means that a truncated header has run into the next record.
        if not colon or (name.lower() in fields and name.lower() in _REQUIRED_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name.lower()] = value.strip(" \t")
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("missing required field")
    return fields, start + length + len(_BLANK_LINE)


def _digest_matches(digest_header: str, content: bytes) -> bool:
    """Verify an ``algorithm:value`` digest in hex, base32 or base64. A missing or unknown algorithm passes."""
    algorithm, _, value = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return (
        value.lower() == digest.hex()
        or value.upper() == b32encode(digest).decode().rstrip("=")
        or value == b64encode(digest).decode().rstrip("=")
    )
