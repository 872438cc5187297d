"""Read and write WARC archives of pages, with support for segmented and revisit records.

A long response is split into a first segment and continuation records, which may be in different files.
The reader groups segments by origin id, sorts them by number, validates the total length and then decodes
the chunked transfer encoding. Unsegmented records need no shuffle.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby, repeat
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    struct,
)

from riskframe.llm import warc_records
from riskframe.llm.columns import fingerprint
from riskframe.llm.runtime import (
    BATCH_BYTES,
    Columns,
    rows_to_columns,
    map_partitions,
    map_texts,
    save,
)
from riskframe.llm.warc_records import CorruptRecordError
from riskframe.sources.folders import list_names, rename

SEGMENT_BYTES = 16 * 2**10
CHUNK_BYTES = 4 * 2**10
ARCHIVE_BYTES = 64 * 2**20

_CAPTURE_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_id string,"
    " payload binary, payload_digest string, problem string"
)
_SEGMENT_SCHEMA = "origin string, number long, fields map<string,string>, block binary"
_CAPTURE_TYPES = {"response", "resource", "revisit", "continuation"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 8 * 2**20
_INTEGER = re.compile(r"-?[0-9]{1,64}")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one capture per row to a new folder of ``.warc.gz`` files, with per-record gzip compression.

    The payload is the UTF-8 HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest ``page_id`` (nulls last) gets a response record and the others get revisit records.
    Duplicate rows produce identical records. A null URL is written as ``about:blank``. Each file holds at most
    ``archive_bytes`` of content blocks.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"A segment holds between 1 and {_MAX_SEGMENT_BYTES} bytes")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_gzip_members(batch: pa.RecordBatch) -> Columns:
        captures = (
            _format_capture(row, date, segment_bytes, chunk_bytes)
            for row in batch.to_pylist()
        )
        return [
            [
                _truncated_gzip_member(record)
                for records in captures
                for record in records
            ]
        ]

    # The text writer passes bytes through unchanged, and commits tasks safely on any file system.
    lines = map_texts(
        _plan_captures(pages, min_revisit_bytes), build_gzip_members, "member binary"
    )
    writer = lines.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, archive_bytes // segment_bytes)).text(
        folder, "none", lineSep="\0"
    )
    for name in list_names(pages.sparkSession, folder):
        if name.endswith(".txt"):
            rename(
                pages.sparkSession,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per response, resource or revisit.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id``, the ``payload``, its computed
    ``payload_digest`` and ``problem``. The payload is null for revisits; see :func:`resolve_revisits`. It is also null
    for captures with missing segments, a length or digest mismatch, or invalid framing, as reported in ``problem``.
    A file that cannot be fully read adds a row with only ``problem`` set. Each task reads one file at a time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files = files.select("path", "content")
    unsegmented = map_partitions(
        files,
        lambda batches: _batch_rows(_iter_unsegmented_captures(batches)),
        _CAPTURE_SCHEMA,
    )
    segments = map_partitions(
        files, lambda batches: _batch_rows(_iter_segments(batches)), _SEGMENT_SCHEMA
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.union(
        map_partitions(
            sorted_segments,
            lambda batches: _batch_rows(_reassemble_segments(batches)),
            _CAPTURE_SCHEMA,
        )
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, and add that page id as ``refers_to``.

    The values stay null if the response is missing. Reduce the payload to what is needed before calling this.
    """
    captures = save(captures)
    referenced_ids = captures.select(col("refers_to_id").alias("record_id")).distinct()
    # Materialize the responses so that adaptive execution can split join partitions skewed by a very common payload.
    responses = save(
        captures.join(referenced_ids, "record_id", "left_semi")
        .select(
            col("record_id").alias("refers_to_id"),
            struct("page_id", *columns).alias("response"),
        )
        .dropDuplicates(["refers_to_id"])
    )
    filled_columns = {name: coalesce(name, col("response")[name]) for name in columns}
    joined = captures.join(responses, "refers_to_id", "left").withColumns(
        filled_columns
    )
    return joined.select(*captures.columns, col("response.page_id").alias("refers_to"))


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload as ``text``, its ``capture`` and, for duplicate payloads, the ``first`` capture."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    page_id = col("page_id").cast("long")
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    capture = struct(
        page_id.isNull().alias("is_nameless"),
        page_id.alias("page_id"),
        url.alias("url"),
        _capture_key(page_id, url).alias("identity"),
    )
    rows = pages.select(
        "page_id", "url", payload.alias("text"), fingerprint(payload).alias("content")
    )
    rows = rows.select("text", "content", capture.alias("capture"))
    first_captures = (
        rows.filter(octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("capture").alias("first"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    return rows.join(save(first_captures), "content", "left").select(
        "text", "capture", "first"
    )


def _capture_key(page_id: Column, url: Column) -> Column:
    return fingerprint(
        concat_ws(" ", F.hex("content"), coalesce(page_id.cast("string"), lit("")), url)
    )


def _format_capture(
    row: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    capture = row["capture"]
    first_capture = row["first"] or row["capture"]
    payload = row["text"]
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], safe=punctuation),
    }
    fields = {
        "WARC-Record-ID": _record_id(capture),
        **common_fields,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(payload)}",
    }
    if first_capture != capture:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(first_capture),
            "WARC-Refers-To-Target-URI": quote(first_capture["url"], safe=punctuation),
            "WARC-Refers-To-Date": date,
        }
        yield warc_records.format_record(
            {"WARC-Type": "revisit", **fields, **revisit_fields}, b""
        )
        return

    block = warc_records.format_response(payload, chunk_bytes)
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None,
    }
    yield warc_records.format_record(
        {"WARC-Type": "response", **fields}, block[:segment_bytes]
    )
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(capture, number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc_records.format_record(
            continuation, block[start : start + segment_bytes]
        )


def _record_id(capture: dict, segment: int = 1) -> str:
    """Derive a deterministic id from the page, so revisits can reference responses and retries write the same ids."""
    return f"<{uuid.uuid5(uuid.UUID(bytes=capture['identity']), str(segment)).urn}>"


def _truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the last byte. Below 16 MiB it is zero, so the writer's line separator restores it."""
    member = zlib.compress(record, level=3, wbits=31)
    if member[-1]:
        raise ValueError("The header of a record is too long to be archived")
    return member[:-1]


def _iter_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes | CorruptRecordError]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                records = warc_records.parse_records(content.as_buffer())
                yield from (
                    record
                    for record in records
                    if record[0].get("warc-type") in _CAPTURE_TYPES
                )
            except (CorruptRecordError, OSError) as error:
                yield {}, CorruptRecordError(f"{path}: {error}")


def _iter_unsegmented_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        _parse_capture(fields, block)
        for fields, block in _iter_records(batches)
        if "warc-segment-number" not in fields
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for fields, block in _iter_records(batches):
        if "warc-segment-number" in fields:
            origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
            yield origin, _parse_long(fields["warc-segment-number"]), fields, block


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Reassemble records from a stream of sorted segments, yielding one row per archived copy of a record."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for origin, segments in groupby(rows, itemgetter("origin")):
        by_number, n_copies = {}, 0
        for segment in segments:
            by_number[segment["number"]] = segment
            n_copies += segment["number"] == 1
        fields = (
            dict(by_number[1]["fields"]) if n_copies else {"warc-record-id": origin}
        )
        total_length = _parse_long(
            dict(segment["fields"]).get("warc-segment-total-length")
        )
        block = b"".join(segment["block"] for segment in by_number.values())
        if total_length is None or list(by_number) != list(
            range(1, len(by_number) + 1)
        ):
            block = CorruptRecordError("segments are missing")
        elif total_length != len(block):
            block = CorruptRecordError(
                f"the segments hold {len(block)} bytes instead of {total_length}"
            )
        yield from repeat(_parse_capture(fields, block), max(n_copies, 1))


def _parse_capture(fields: dict[str, str], block: bytes | CorruptRecordError) -> tuple:
    record_id, record_type, url = (
        fields.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri")
    )
    metadata = (
        record_id,
        record_type,
        _parse_long(fields.get("warc-page-id")),
        url,
        fields.get("warc-refers-to"),
    )
    if isinstance(block, CorruptRecordError):
        return *metadata, None, None, str(block)
    if record_type == "revisit":
        return *metadata, None, None, None
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_records.parse_response(block) if is_http else block
    except CorruptRecordError as error:
        return _parse_capture(fields, error)
    digest = warc_records.payload_digest(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return _parse_capture(
            fields, CorruptRecordError("the payload does not match its digest")
        )
    return *metadata, payload, digest, None


def _parse_long(value: str | None) -> int | None:
    is_long = (
        value is not None
        and _INTEGER.fullmatch(value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_long else None


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if n_bytes >= BATCH_BYTES:
            yield rows_to_columns(batch)
            batch, n_bytes = [], 0
    yield rows_to_columns(batch)
