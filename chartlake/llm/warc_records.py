"""Parse WARC records (ISO 28500) and recompress a gzip stream into one member per record."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
# Exceptions raised when decompressing or parsing a corrupt archive.
CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 16 << 20
_COPY_BYTES = 1 << 20


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header and its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line:
            raise ValueError("a record's header does not end")
        header += line
    return bytes(header)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, keeping the first of duplicates."""
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")
    split_lines = (line.partition(":") for line in reversed(lines))
    return {name.lower(): value.strip() for name, colon, value in split_lines if colon}


def iter_gzip_members(
    compressed: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record recompressed as a separate gzip member.

    The input is decompressed once. Content blocks are streamed in chunks, so at most one
    compressed record is held in memory.
    """
    with gzip.open(compressed) as stream:
        while header := read_header(stream):
            fields = parse_header_fields(header)
            remaining_bytes = _parse_block_length(fields)
            compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
            parts = [compressor.compress(header)]
            while remaining_bytes:
                chunk = stream.read(min(remaining_bytes, _COPY_BYTES))
                if not chunk:
                    raise EOFError("a record's block is cut off")
                parts.append(compressor.compress(chunk))
                remaining_bytes -= len(chunk)
            yield fields, b"".join(
                [*parts, compressor.compress(BLANK_LINE), compressor.flush()]
            )


def parse_gzip_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into WARC fields and payload (the block without any HTTP header)."""
    record = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    fields = parse_header_fields(read_header(record))
    block = record.read(_parse_block_length(fields))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(BLANK_LINE)[2] if is_http else block


def _parse_block_length(fields: dict[str, str]) -> int:
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return int(length)
