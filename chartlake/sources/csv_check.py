"""Validate the structure of a CSV file without parsing its fields.

Fields are comma-delimited, and records end with LF or CRLF. In a field that starts with a double
quote, commas and line breaks are literal and ``""`` is an escaped quote. A byte-order mark (BOM)
and empty lines are ignored.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Iterator
from itertools import repeat
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECK_SCHEMA = pa.schema(
    {
        "header": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "problem": pa.string(),
        "record_end": pa.string(),
        "is_regular": pa.bool_(),
    }
)
BLOCK_BYTES = 1 << 20

# A quoted field that is still open after this many bytes is treated as unterminated.
_MAX_RECORD_BYTES = 256 << 20
_QUOTED_CONTENT = rb'(?:[^"]++|"")*+'
_QUOTED = re.compile(rb'"(?<![^,\n]")(%s)("|\Z)' % _QUOTED_CONTENT)
_FIELD = re.compile(
    rb'(?:"(%s)")?+((?:[^,\r\n]|\r(?!\n))*+)(,|(?:\r?\n)++|\Z)' % _QUOTED_CONTENT
)
_LEADING_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
# Masks the quoted fields in a block. This byte never occurs in valid UTF-8.
_QUOTED_PLACEHOLDER = b"\xff"
_TEXT_AFTER_QUOTE = re.compile(_QUOTED_PLACEHOLDER + rb"[^,\n]")
_BLANK_BYTES = bytes(range(33))


def check_file(file: BinaryIO, block_bytes: int = BLOCK_BYTES) -> dict:
    """Validate a CSV file and return the metadata needed to read it.

    - ``header``: the lowercased column names.
    - ``row_count``: the number of records, excluding the header.
    - ``problem``: None, or one of ``not_utf8``, ``no_header``, ``open_quote`` or ``wide_record``.
    - ``record_end``: the line separator outside quotes, or None if there are no multiline records.
    - ``is_regular``: whether Spark is guaranteed to parse the file correctly. False for stray
      quotes, bare carriage returns, whitespace-only lines, mixed line endings combined with quoted
      line breaks, or a first column name that needs quoting (a BOM would hide the opening quote).
    """
    header = None
    record_count = 0
    max_fields = 0
    has_open_quote = False
    is_regular = True
    is_multiline = False
    crlf_count = 0
    line_end_count = 0
    for block, parts in _read_blocks(file, block_bytes):
        if not block.isascii() and not _is_utf8(block):
            return {"problem": "not_utf8"}
        masked = _QUOTED_PLACEHOLDER.join(parts[::3])
        quoted_content = b"".join(parts[1::3])
        is_multiline = (
            is_multiline or b"\n" in quoted_content or b"\r" in quoted_content
        )
        if b"\r" in masked:
            crlf_count += masked.count(b"\r\n")
            masked = masked.replace(b"\r\n", b"\n")
        all_lines = masked.split(b"\n")
        line_end_count += len(all_lines) - 1
        lines = list(filter(None, all_lines))
        if lines and header is None:
            header = [name.decode().lower() for name in next(_parse_records(block))]
        record_count += len(lines)
        max_fields = max(
            max_fields, 1 + max(map(bytes.count, lines, repeat(b",")), default=0)
        )
        has_open_quote = _has_unclosed_quote(parts)
        is_regular = is_regular and _is_regular(masked, lines)

    if header is None or has_open_quote or max_fields > len(header):
        return {
            "problem": (
                "open_quote"
                if has_open_quote
                else "wide_record" if header else "no_header"
            )
        }
    has_mixed_endings = is_multiline and 0 < crlf_count < line_end_count
    return {
        "header": header,
        "row_count": record_count - 1,
        "problem": None,
        "record_end": None if not is_multiline else "\r\n" if crlf_count else "\n",
        "is_regular": is_regular
        and not has_mixed_endings
        and not set(header[0]) & set(',"\r\n'),
    }


def write_normalized_csv(
    source: BinaryIO, target: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> None:
    """Copy a valid CSV file, quoting every field and terminating every record with LF."""
    for block, _ in _read_blocks(source, block_bytes):
        for fields in _parse_records(block):
            target.write(
                b'"%s"\n' % b'","'.join(field.replace(b'"', b'""') for field in fields)
            )


def _read_blocks(
    file: BinaryIO, block_bytes: int
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield record-aligned blocks and their parts: unquoted text, quoted text, end quote, ..."""
    block = (file.read(block_bytes) + file.readline()).removeprefix(codecs.BOM_UTF8)
    while block:
        parts = _QUOTED.split(block)
        if not _has_unclosed_quote(parts):
            yield block, parts
            block = file.read(block_bytes) + file.readline()
        elif len(block) < _MAX_RECORD_BYTES and (
            chunk := file.read(len(block)) + file.readline()
        ):
            block += chunk
        else:
            yield block, parts
            return


def _has_unclosed_quote(parts: list[bytes]) -> bool:
    return len(parts) > 1 and not parts[-2]


def _parse_records(block: bytes) -> Iterator[list[bytes]]:
    """Yield each record's fields, unquoted. Used only for headers and files being normalized."""
    fields = []
    for match in _FIELD.finditer(block, _LEADING_EMPTY_LINES.match(block).end()):
        if fields or match[0]:
            fields.append((match[1] or b"").replace(b'""', b'"') + match[2])
            if match[3] != b",":
                yield fields
                fields = []


def _is_regular(masked: bytes, lines: list[bytes]) -> bool:
    if (
        b'"' in masked
        or b"\r" in masked
        or b"\0" in masked
        or _TEXT_AFTER_QUOTE.search(masked)
    ):
        return False
    return min(lines, default=b"!") >= b"!" or all(
        line.strip(_BLANK_BYTES) for line in lines
    )


def _is_utf8(block: bytes) -> bool:
    try:
        block.decode()
    except UnicodeDecodeError:
        return False
    return True
