"""Tests for WARC round trips and reading each record exactly once at any split size."""

import gzip
import hashlib
import io
import itertools
import random
from pathlib import Path

import pytest

from cartload.llm import queries
from cartload.llm.duckdb_sql import WARC_ROUND_TRIP
from cartload.llm.warc import read_archives, write_archives
from cartload.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    records_in_range,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string, payload int"


def read_blocks_in_splits(data, split_bytes):
    offsets = [*range(0, len(data), split_bytes), len(data)]
    return [
        record.block
        for start, end in itertools.pairwise(offsets)
        for record in records_in_range(io.BytesIO(data), start, end, len(data))
    ]


def archive(blocks):
    return b"".join(encode_record({"WARC-Type": "resource"}, block) for block in blocks)


def test_round_trip_stores_large_duplicate_payloads_as_revisits(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # Synthetic pages, including a URL that attempts header injection and HTML that mimics a record.
    pages = [
        (1, "http://example.com/a", large_html),
        (1, "http://example.com/a", large_html),
        (7, "http://example.com/\r\nWARC-Type: warcinfo", large_html),
        (4, None, large_html),
        (None, "", large_html),
        (2, "http://example.com/ü", small_html),
        (3, "http://example.com/c", small_html),
        (5, "http://example.com/d", None),
        (6, "http://example.com/e", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        (8, "http://example.com/f", generate_text(1, 200_000)),
    ]
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(
        table(spark, [(*page, 0) for page in pages], PAGES_SCHEMA), archive_dir
    ) == len(pages)
    records = read_archives(spark, archive_dir, split_bytes=50_000).collect()

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert sorted(str(record.page_id) for record in records) == sorted(
        str(page[0]) for page in pages
    )
    for record in records:
        payload = payloads[record.page_id]
        is_revisit = record.page_id in (1, 4)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", 7, None) if is_revisit else ("response", None, payload)
        assert (record.record_type, record.refers_to, record.payload) == expected
    headers = {record.page_id: record.headers for record in records}
    assert headers[4]["warc-refers-to"] == headers[7]["warc-record-id"]
    assert all(
        gzip.decompress(file.read_bytes())[:8] == b"WARC/1.1"
        for file in Path(archive_dir).iterdir()
    )


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "archives")
    assert write_archives(table(spark, [], PAGES_SCHEMA), archive_dir) == 0
    assert read_archives(spark, archive_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), archive_dir)


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 1000])
def test_every_split_size_yields_each_record_once(split_bytes):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        *(random.Random(seed).randbytes(40 * seed) for seed in range(8)),
    ]
    assert read_blocks_in_splits(archive(blocks), split_bytes) == blocks


def test_archive_nested_in_payload_is_not_parsed_as_records():
    inner_archive = archive(random.Random(seed).randbytes(900) for seed in range(200))
    header = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % len(inner_archive)
    outer_record = gzip.compress(header + inner_archive + b"\r\n\r\n", compresslevel=0)
    data = archive([b"before"]) + outer_record + archive([b"after"])
    assert read_blocks_in_splits(data, 20_000) == [b"before", inner_archive, b"after"]


@pytest.mark.parametrize("split_bytes", [500, 100_000])
def test_corrupt_archive_raises_error(split_bytes):
    data = archive(random.Random(seed).randbytes(300) for seed in range(10))
    # Deliberately corrupt the archive by truncating it or removing bytes from the middle.
    for corrupted in (data[:-9], data[:2000] + data[2010:]):
        with pytest.raises(CorruptArchiveError):
            read_blocks_in_splits(corrupted, split_bytes)


def test_round_trip_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir), WARC_ROUND_TRIP, sample_dir
    )
