"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.llm import definitions, jobs, warc_format
from bidtrail.llm.warc import read_warc, write_warc
from bidtrail.llm.warc_format import CorruptRange, Record, encode_record, scan_records
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    return encode_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2025-01-01",
        },
        block,
    )


def salvage_entries(content, max_record_bytes=1 << 20):
    return list(scan_records(pa.BufferReader(content), max_record_bytes))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.booleans(),
    st.integers(0, 10**6),
    st.sampled_from([b"", b"?", b"\x1f\x8b\x08junk", b"WARC/1.1\r\nA: b\r\n"]),
)
def test_recovers_all_records_outside_corrupt_range(is_gzipped, seed, inserted):
    rng = random.Random(seed)
    blocks = [
        rng.randbytes(rng.choice([0, 40, 300, 20_000])) + b"\r\n\r\nWARC/1.0\r\n"
        for _ in range(8)
    ]
    encoded = [
        (
            gzip.compress(make_warc_record(*item))
            if is_gzipped
            else make_warc_record(*item)
        )
        for item in enumerate(blocks)
    ]
    offsets = list(accumulate(map(len, encoded), initial=0))
    start = rng.choice(offsets[:-1]) + rng.randrange(150)
    end = start + rng.choice([0, 1, 30, 500])
    content = b"".join(encoded)[:start] + inserted + b"".join(encoded)[end:]

    entries = salvage_entries(content)
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(content),
    ]
    assert not any(
        isinstance(prev, CorruptRange) and isinstance(curr, CorruptRange)
        for prev, curr in pairwise(entries)
    )
    recovered = {
        entry.fields["warc-record-id"]: entry.block
        for entry in entries
        if isinstance(entry, Record)
    }
    intact = {
        str(n): blocks[n]
        for n, (low, high) in enumerate(pairwise(offsets))
        if high <= start or low >= end
    }
    assert intact.items() <= recovered.items() and set(recovered.values()) <= set(
        blocks
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            make_warc_record(1, b"block").replace(b"block", b"blOck"),
            "wrong block digest",
        ),
        (
            make_warc_record(1, b"block").replace(b"Length: 5", b"Length: 9"),
            "wrong content length",
        ),
        (
            make_warc_record(1, b"block").replace(b"Length: 5", b"Length: 99999"),
            "truncated record",
        ),
        (
            make_warc_record(1, b"block").replace(b"Length: 5", b"Length: -5"),
            "malformed header",
        ),
        (
            make_warc_record(1, b"block").replace(b"WARC-Type", b"Type"),
            "missing required field",
        ),
        (
            gzip.compress(make_warc_record(1, b"block"), mtime=0)[:-8] + bytes(8),
            "corrupt gzip member",
        ),
        (gzip.compress(b"not a record", mtime=0), "no version line"),
        (
            gzip.compress(make_warc_record(1, bytes(2000)), mtime=0),
            "larger than max_record_bytes",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failed_check(damaged, problem):
    corrupt_range, next_record = salvage_entries(
        damaged + make_warc_record(2, b"later"), max_record_bytes=1000
    )
    assert (corrupt_range, next_record.block) == (
        CorruptRange(0, len(damaged), problem),
        b"later",
    )


def test_skips_truncated_header_without_reading_to_next_blank_line(monkeypatch):
    read_sizes = []
    original_read = warc_format._BufferedReader.read
    monkeypatch.setattr(
        warc_format._BufferedReader,
        "read",
        lambda reader, offset, n: read_sizes.append(n)
        or original_read(reader, offset, n),
    )
    truncated_headers = b"WARC/1.1\r\n" * 5000
    corrupt_range, next_record = salvage_entries(
        truncated_headers + make_warc_record(2, b"later")
    )
    assert (corrupt_range, next_record.block) == (
        CorruptRange(0, len(truncated_headers), "malformed header"),
        b"later",
    )
    assert max(read_sizes) < len(truncated_headers) / 5


def test_reads_format_variants_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"x").digest())
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Date: 2025\r\nWARC-Record-ID:\r\n <a>\r\nContent-Length:1\r\n"
    entries = salvage_entries(
        gzip.compress(
            2 * (header + b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nx\r\n\r\n")
        )
    )
    assert [(entry.fields["warc-record-id"], entry.block) for entry in entries] == [
        ("<a>", b"x")
    ] * 2


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    nested = make_warc_record(1, b"inner").decode()
    responses = [
        *enumerate(EDGE_CASE_TEXTS),
        (-20, large),
        (-20, large),
        (21, small),
        (22, small),
        (None, nested),
    ]
    revisits = [(30, large), (None, large)]
    url = "https://a.example/ö x\r\nWARC-Type: forged"
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, url if page_id else None, html)
            for page_id, html in responses + revisits
        ],
        "digest payload",
    )
    output_dir = str(tmp_path / "with space")
    files = write_warc(pages, output_dir).collect()
    assert len(files) == 2 and sum(file.n_records for file in files) == pages.count()

    def make_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
            *type_and_payload,
        )

    records = read_warc(spark, output_dir)
    assert_same_rows(
        records.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "refers_to",
            "record_type",
            "payload",
        ),
        [
            *(make_expected_row(*page, None) for page in responses),
            *(make_expected_row(*page, -20) for page in revisits),
        ],
    )
    assert {row.url for row in records.collect()} == {
        None,
        "https://a.example/ö%20x%0D%0AWARC-Type:%20forged",
    }
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir)


def test_returns_corrupt_ranges_alongside_recovered_records(spark, tmp_path):
    member = gzip.compress(make_warc_record(1, b"block"))
    (tmp_path / "cut.warc.gz").write_bytes(member[:50] + member + member[:30])
    entries = read_warc(spark, str(tmp_path)).select(
        "start", "end", "record_type", "payload"
    )
    end = 50 + len(member)
    expected = [
        (0, 50, "quarantined", None),
        (50, end, "resource", b"block"),
        (end, end + 30, "quarantined", None),
    ]
    assert_same_rows(entries, expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_job_matches_sql_definition(spark, sample):
    assert_matches_sql(
        jobs.archived_pages(spark, sample), definitions.ARCHIVED_PAGES, sample
    )
