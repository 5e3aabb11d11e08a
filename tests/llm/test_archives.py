"""Tests for WARC archive I/O and deduplication. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from leadflow.llm.revisits import (
    deduplicate_records,
    resolve_revisits,
    build_response_records,
)
from leadflow.llm.warc import (
    format_record,
    parse_records,
    read_archives,
    write_archives,
)

EDGE_CASE_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "https://example.org/a", EDGE_CASE_PAYLOAD),
    (9, "https://example.org/b c\r\nWARC-Type: revisit", EDGE_CASE_PAYLOAD),
    (None, "https://example.org/é", EDGE_CASE_PAYLOAD),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.org/long", "x" * 5_000_000),
    (5, "https://example.org/twice", "hi"),
    (5, "https://example.org/twice", "hi"),
    (0, "https://example.org/older", "hi"),
]


@pytest.fixture
def responses(spark):
    pages_df = spark.createDataFrame(
        PAGES, "page_id long, url string, html string"
    ).coalesce(3)
    return build_response_records(
        pages_df.withColumns(dict.fromkeys(("payload", "original", "date"), F.lit(1)))
    )


def count_references(records):
    return Counter(
        (row.page_id, row.record_type, row.refers_to_page_id) for row in records
    )


def test_round_trip_deduplicates_payloads(spark, tmp_path, responses):
    archive_dir = tmp_path / "with space %20"
    write_archives(deduplicate_records(responses), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir)).collect()

    revisits = [
        (1, "revisit", 9),
        (None, "revisit", 9),
        (2, "revisit", 3),
        (0, "revisit", 5),
    ]
    assert count_references(records) == Counter(
        revisits + [(page_id, "response", None) for page_id in (9, 3, 4, 5, 5)]
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for record in records:
        payload = payloads[record.page_id]
        assert record.payload_bytes == len(payload)
        assert (
            record.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        if record.record_type == "revisit":
            assert (
                record.refers_to_id,
                record.refers_to_url,
                record.refers_to_date,
            ) == record.original[1:]

    stored_payloads = {
        row.page_id: row.payload for row in read_archives(spark, archive_dir).collect()
    }
    assert stored_payloads == payloads | {page_id: None for page_id, _, _ in revisits}
    assert not {row.record_id for row in records} & {
        row.record_id for row in responses.select("record_id").collect()
    }


def test_only_revisit_records_have_profile_and_truncated_headers(responses):
    for record in deduplicate_records(responses.filter("page_id IN (0, 5)")).collect():
        serialized = format_record(record.asDict())
        is_revisit = record.page_id == 0
        assert (
            (b"\r\nWARC-Profile: " in serialized)
            == (b"\r\nWARC-Truncated: length\r\n" in serialized)
            == is_revisit
        )


def test_archives_can_be_deduplicated_again_with_a_later_crawl(
    spark, tmp_path, responses
):
    write_archives(
        deduplicate_records(responses.filter("page_id != 4"), min_bytes=3), tmp_path
    )
    new_crawl_df = build_response_records(
        spark.createDataFrame(
            [(20, "u", EDGE_CASE_PAYLOAD)], "page_id long, url string, html string"
        )
    )
    records = deduplicate_records(
        read_archives(spark, tmp_path).union(new_crawl_df), min_bytes=3
    ).collect()

    expected_responses = [
        (page_id, "response", None) for page_id in (20, 2, 3, 5, 5, 0)
    ]
    assert count_references(records) == Counter(
        [(1, "revisit", 20), (9, "revisit", 20), *expected_responses]
    )


def test_writes_one_gzip_member_per_record_and_rejects_overwrite(tmp_path, responses):
    write_archives(responses.coalesce(1), tmp_path)
    (archive,) = tmp_path.glob("*.warc.gz")

    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )

    with pytest.raises(ValueError, match="ends inside a record"):
        list(parse_records(io.BytesIO(gzip.decompress(archive.read_bytes())[:-9])))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(responses, tmp_path)
