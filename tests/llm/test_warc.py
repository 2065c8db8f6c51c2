"""Test that pages round-trip through WARC archives unchanged."""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from milepost.llm import warc
from tests.support import make_df

SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One payload and one URL mimic WARC headers to test for header injection.
WARC_LIKE_PAYLOAD = "é\U0001f697\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", "<p>same"),
    (2, "http://a.example/2", "<p>same"),
    (2, "http://a.example/2", "<p>same"),
    (None, "http://a.example/", "<p>same"),
    (7, None, None),
    (8, "http://a.example/ é\r\nWARC-Type: revisit", ""),
    (9, "http://b.example", WARC_LIKE_PAYLOAD),
    (None, "http://c.example", "long " * 600_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archives") / "crawl 1")
    warc.write_archive(
        make_df(spark, PAGES, SCHEMA).coalesce(2).withColumn("payload", lit(1)),
        archive_dir,
    )
    return archive_dir


def test_read_records_returns_payloads_and_revisit_references(spark, archive):
    actual = warc.read_records(warc.read_index(spark, archive), archive).collect()
    expected = Counter()
    for (page_id, url, html), original_id in zip(
        PAGES, [2, None, None, 2, None, 7, None, None]
    ):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        digest = b32encode(sha1(payload).digest()).decode()
        expected[
            page_id, record_type, original_id, len(payload), digest, stored_payload, url
        ] += 1
    assert Counter(map(tuple, actual)) == expected


def test_read_pages_resolves_revisits_to_original_html(spark, archive):
    selected_df = warc.read_index(spark, archive).filter("page_id IN (5, 8, 9)")
    assert sorted(warc.read_pages(selected_df, archive).collect()) == [
        PAGES[0],
        PAGES[5],
        PAGES[6],
    ]


def test_index_covers_files_with_contiguous_gzip_members(spark, archive):
    end_offsets = Counter()
    for entry in warc.read_index(spark, archive).orderBy("offset").collect():
        assert entry.offset == end_offsets[entry.file]
        end_offsets[entry.file] += entry.length
        record = gzip.decompress(
            Path(archive, entry.file).read_bytes()[
                entry.offset : end_offsets[entry.file]
            ]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
    assert end_offsets == {
        file.name: file.stat().st_size for file in Path(archive).glob("*.warc.gz")
    }


def test_rejects_truncated_record_and_archive_overwrite(spark, archive):
    truncated_df = warc.read_index(spark, archive).withColumn(
        "length", col("length") - 1
    )
    with pytest.raises(PythonException, match="Damaged record"):
        warc.read_records(truncated_df.limit(1), archive).collect()
    with pytest.raises(FileExistsError):
        warc.write_archive(make_df(spark, [], SCHEMA), archive)


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [(0, 10), (10, 5), (20, 5), (100, 5), (105, warc.BYTES_PER_READ)]
    entries = [
        warc.IndexEntry("file", *byte_range, "digest", None)
        for byte_range in byte_ranges
    ]
    assert [len(group) for group in warc.coalesce_ranges(entries, max_gap=5)] == [
        3,
        1,
        1,
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = warc.write_archive(
        make_df(spark, PAGES[:6], SCHEMA), str(tmp_path), min_revisit_bytes=1
    )
    assert {
        row.page_id for row in index_df.filter("record_type = 'revisit'").collect()
    } == {5, None}


def test_handles_empty_input(spark, tmp_path):
    index_df = warc.write_archive(make_df(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).collect() == []
