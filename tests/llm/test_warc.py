"""Tests for WARC archives: file format compliance and page round trips."""

import hashlib
import struct

import pytest
import zstandard

from quotemill.llm import queries, sql, warc
from tests.llm.conftest import prose
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHARED = "é" * 500
SHORT = "a" * 999
LONG = f"<p>{prose(1, 200_000)}"
# Synthetic line breaks and a WARC header are injected into pages to try to break record framing.
INJECTED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
ROWS = [
    (1, "https://example.org/a b\r\nWARC-Type: revisit", SHARED),
    (1, "https://example.org/again", SHARED),
    (9, None, SHARED),
    (9, "", SHARED),
    (None, "https://example.org/none", SHARED),
    (3, "https://example.org/é", SHORT),
    (4, "https://example.org/4", SHORT),
    (5, "https://example.org/5", None),
    (6, "https://example.org/6", ""),
    (7, "https://example.org/7", LONG),
    (8, "https://example.org/8", INJECTED_WARC_HEADER),
]


def test_edge_case_pages_round_trip(spark, as_on_a_cluster, tmp_path):
    pages_df = create_df(spark, ROWS, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS refers_to"
    )
    warc.write_archives(pages_df, str(tmp_path), file_bytes=2000)
    records_df = warc.read_archives(spark, str(tmp_path))
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, None) if page_id == 1 else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    actual = collect_sorted_rows(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(actual, expected)
    urls = collect_sorted_rows(records_df.filter("page_id IN (3, 9)"), "url")
    assert urls == [("about:blank",)] * 2 + [("https://example.org/%C3%A9",)]


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    warc.write_archives(pages_df, str(tmp_path))
    (data,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, dict_size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
    remaining = data[8 + dict_size :]
    assert magic == 0x184D2A5D and dictionary.dict_id()
    records = []
    while remaining:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == pages_df.count()
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert len(data) < 0.85 * sum(len(zstandard.compress(record)) for record in records)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_input_and_all_null_page(spark, tmp_path, rows):
    warc.write_archives(create_df(spark, rows, PAGES_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "page_id", "payload_bytes"
    ) == [(None, 0)] * len(rows)


def test_truncated_archive_raises_error(spark, tmp_path):
    warc.write_archives(create_df(spark, ROWS, PAGES_SCHEMA).coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.zst")
    path.write_bytes(path.read_bytes()[:-100])
    with pytest.raises(Exception, match="records|digest"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), sql.ARCHIVED_PAGES, sample_dir
    )


def test_read_batches_are_limited_by_byte_size():
    records = [{"url": "u", "payload": b"x" * (3 << 20)}] * 5 + [
        {"url": "u", "payload": None}
    ] * 10
    assert list(map(len, warc._batch_records(iter(records)))) == [2, 2, 11]
