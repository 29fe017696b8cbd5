"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n"
    b"\r\n"
)

_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*chunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 24


class MalformedArchiveError(ValueError):
    """Raised when part of an archive is malformed. The message briefly describes the problem."""


def build_gzipped_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + b"\r\n\r\n", level=1, wbits=31)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of an uncompressed stream, lowercasing field names."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError("no record where one should start")
        fields = _read_fields(stream)
        if (content_length := parse_int_field(fields, "content-length")) is None:
            raise MalformedArchiveError("record without a length")
        yield fields, _read_exactly(stream, content_length)


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a non-negative integer, or return None if it is absent."""
    if (value := fields.get(name)) is None:
        return None
    if not (value.isascii() and value.isdigit() and len(value) <= 18):
        raise MalformedArchiveError(f"bad {name}")
    return int(value)


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            HTTP_RESPONSE_HEADER,
            *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message without chunk framing, chunk extensions or trailers."""
    if not (separator := _HEADER_END.search(message)):
        raise MalformedArchiveError("HTTP header does not end")
    if not _CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks = []
    while separator and (size_line := _CHUNK_SIZE.match(message, separator.end())):
        end = min(size_line.end() + int(size_line[1], 16), len(message) + 1)
        if end == size_line.end():
            return b"".join(chunks)
        chunks.append(message[size_line.end() : end])
        separator = _LINE_END.match(message, end)
    raise MalformedArchiveError("bad chunk framing")


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest that identifies a payload in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    for raw_line in stream:
        if not (line := raw_line.decode(errors="replace").rstrip("\r\n")):
            return fields
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    raise MalformedArchiveError("record is cut off")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes, in chunks so that a corrupt length can't exhaust memory."""
    chunks = []
    while size:
        if not (chunk := stream.read(min(size, _READ_BYTES))):
            raise MalformedArchiveError("record is cut off")
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
