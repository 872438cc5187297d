"""Test WARC round trips and parsing of manually constructed archives."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import queries, warc, warc_records
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text

PAGES_SCHEMA = (
    "page_id long, url string, html string, text string, content string, first string"
)


def make_pages(spark, rows):
    return spark.createDataFrame(
        [(*row, "x", "y", "z") for row in rows], PAGES_SCHEMA
    ).coalesce(2)


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        warc_records.parse_response(warc_records.format_response(payload, chunk_bytes))
        == payload
    )


def test_reassembles_edge_case_pages_from_segments_across_files(spark, tmp_path):
    long_text = generate_text(1, 3000) + "é😀"
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0"
    rows = [
        ((5, "http://a/5", long_text), "revisit", 3),
        ((3, "http://a/ü ber\r\nWARC-Type: x", long_text), "response", None),
        ((None, None, long_text), "revisit", 3),
        ((7, "http://a/7", None), "response", None),
        ((8, "http://a/8", ""), "revisit", 7),
        ((9, "http://a/9", framing * 99), "response", None),
        ((9, "http://a/9", framing * 99), "response", None),
    ]
    archive_dir = f"{tmp_path}/archives"
    pages_df = make_pages(spark, [row[0] for row in rows])
    warc.write_archives(
        pages_df, archive_dir, segment_bytes=700, chunk_bytes=333, archive_bytes=3000
    )
    captures_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    expected = [
        (page[0], (page[2] or "").encode(), record_type, refers_to, None)
        for page, record_type, refers_to in rows
    ]
    assert_same_rows(
        captures_df.select("page_id", "payload", "record_type", "refers_to", "problem"),
        expected,
    )

    archives = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("archives/*.warc.gz")
    ]
    assert all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )
    assert sum(b"WARC-Type: continuation" in archive for archive in archives) > 3


def test_corruption_is_reported_per_capture(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupted.
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    block += b"2;name=value\r\nab\r\n1\r\nc\r\n0\r\nTrailer: x\r\n\r\n"

    def make_response(record_id, content, **extra_headers):
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http",
        }
        headers |= {
            key.replace("_", "-"): value for key, value in extra_headers.items()
        }
        return warc_records.format_record(headers, content)

    def make_continuation(origin_id, segment_no, content, total_length=None):
        headers = {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": total_length,
        }
        return warc_records.format_record(
            {"WARC-Type": "continuation", **headers}, content
        )

    records = [
        warc_records.format_record({"WARC-Type": "warcinfo"}, b"software: test"),
        make_continuation("shuffled", 3, block[60:], len(block)),
        make_continuation("shuffled", 2, block[10:60]),
        *(
            make_response(record_id, block[:10], warc_segment_number=1)
            for record_id in ("shuffled", "gap", "short")
        ),
        make_continuation("gap", 3, block[60:], len(block)),
        make_continuation("short", 2, block[10:], len(block) + 1),
        make_continuation("orphan", 2, block[10:], len(block)),
        make_continuation("endless", "9" * 5000, block[10:], "9" * 5000),
        make_response("framing", block[:70]),
        make_response("digest", block, warc_payload_digest=f"sha1:{'A' * 32}"),
        make_response("cut", block)[:-20],
    ]
    (tmp_path / "by-hand.warc").write_bytes(b"".join(records))
    actual = {
        row.record_id: row.problem or row.payload
        for row in warc.read_archives(spark, str(tmp_path)).collect()
    }
    assert actual.pop("shuffled") == b"abc"
    expected = {
        "gap": "missing",
        "orphan": "missing",
        "endless": "missing",
        "short": "instead of",
    }
    expected |= {"framing": "framing", "digest": "digest", None: "shorter"}
    assert actual.keys() == expected.keys() and all(
        expected[record_id] in error for record_id, error in actual.items()
    )


def test_empty_input_writes_no_captures_and_existing_output_is_rejected(
    spark, tmp_path
):
    warc.write_archives(make_pages(spark, []), f"{tmp_path}/archives")
    assert warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/archives")
    ).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(make_pages(spark, []), f"{tmp_path}/archives")


def test_archive_round_trip_preserves_payloads(spark, small_dir):
    payloads = {
        row.page_id: row.html.encode()
        for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
            None,
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archive_round_trip(spark, small_dir), expected)
