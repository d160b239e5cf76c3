"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member to support byte-range reads."""

import zlib
from collections.abc import Mapping
from typing import NamedTuple

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 4


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP response body in the content block."""
        return self.block.partition(_BLANK_LINE)[2]


def compress(content: bytes) -> bytes:
    """Compress ``content`` into one gzip member. Concatenated members form a valid gzip file."""
    return zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress one gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def pack(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record. Field values must not contain line breaks."""
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    )


def unpack(member: bytes) -> Record:
    """Decompress and parse the record in a gzip member."""
    header, _, body = decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", 0))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not a whole WARC record: {header[:80]!r}")
    return Record(fields, body[:length])


def build_http_header(payload_bytes: int) -> bytes:
    """Build the status line and headers of a page's HTTP response."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )
