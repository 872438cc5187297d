"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


class CorruptRecordError(ValueError):
    """Raised when archive data is malformed or does not match its declared framing."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, including its trailing CRLFs. Fields set to ``None`` are omitted."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(archive: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record in a plain or gzipped archive."""
    is_gzip = archive[:2].to_pybytes() == b"\x1f\x8b"
    stream = io.BufferedReader(
        pa.input_stream(archive, compression="gzip" if is_gzip else None), 2**18
    )
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise CorruptRecordError("no record starts where one should")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_fields(b"".join(lines))
        length = fields.get("content-length", "")
        if (
            not length.isdecimal()
            or len(length) > 10
            or len(block := stream.read(int(length))) < int(length)
        ):
            raise CorruptRecordError(
                "a record is shorter than its Content-Length, or has none"
            )
        yield fields, block


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, using chunked transfer encoding if it exceeds ``chunk_bytes``."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (header, len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    framed = (b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return b"".join([header, b"Transfer-Encoding: chunked\r\n\r\n", *framed])


def parse_response(block: bytes) -> bytes:
    """Return the body of an HTTP response, without chunk framing, extensions or trailers."""
    header_end = _HEADER_END.search(block)
    if header_end is None:
        raise CorruptRecordError("the HTTP header does not end")
    offset = header_end.end()
    if (
        "chunked"
        not in _parse_fields(block[:offset]).get("transfer-encoding", "").lower()
    ):
        return block[offset:]
    chunks = []
    while size_match := _CHUNK_SIZE.match(block, offset):
        end = min(size_match.end() + int(size_match[1], 16), len(block))
        if not int(size_match[1], 16):
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(block, end)):
            break
        chunks.append(block[size_match.end() : end])
        offset = line_end.end()
    raise CorruptRecordError("the chunk framing is broken")


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }
