"""Pure-Python reference implementation of ingestion, used to compute expected test results."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from datetime import datetime
from typing import NamedTuple

from chartlake.entities import ENTITY_NAMES


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into a header and records, or return None if it is empty or malformed."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = []
    field = None
    in_quotes = False
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        position += 1
        if in_quotes and pair == '""':
            field, position = field + '"', position + 1
        elif in_quotes:
            field, in_quotes = (field, False) if char == '"' else (field + char, True)
        elif char == '"' and field is None:
            field, in_quotes = "", True
        elif char == ",":
            fields, field = [*fields, field or ""], None
        elif char == "\n":
            if fields or field is not None:
                records.append([*fields, field or ""])
            fields, field = [], None
        elif pair != "\r\n":
            field = (field or "") + char
    if fields or field is not None:
        records.append([*fields, field or ""])
    if in_quotes or not records or max(map(len, records)) > len(records[0]):
        return None
    return records


def project(records: list[list[str]], columns: list[str]) -> list[tuple]:
    """Select ``columns`` from each record after the header."""
    header = [name.lower() for name in records[0]]
    padded = (record + [""] * len(header) for record in records[1:])
    return [
        tuple(r[header.index(c)] if c in header else None for c in columns)
        for r in padded
    ]


def parse_batch_timestamp(text: str | None) -> datetime | None:
    """Parse a batch timestamp as a naive UTC datetime, or return None if it is invalid."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ", text or ""):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def entity_from_filename(filename: str) -> str:
    """Derive the entity name from a filename."""
    return posixpath.splitext(posixpath.basename(filename))[0].lower()


class BatchFile(NamedTuple):
    """A landing file that belongs to a batch; ``records`` is None if it cannot be parsed."""

    path: str
    feed: str
    batch: datetime
    entity: str
    records: list[list[str]] | None


def batch_files(contents_by_path: dict[str, str]) -> list[BatchFile]:
    """Parse the files whose paths match ``<feed>/<batch timestamp>/<name>.csv``."""
    files = []
    for path, content in contents_by_path.items():
        parts = path.split("/")
        if len(parts) == 3 and all(parts) and path.lower().endswith(".csv"):
            if batch := parse_batch_timestamp(parts[1]):
                files.append(
                    BatchFile(
                        path,
                        parts[0],
                        batch,
                        entity_from_filename(path),
                        parse_csv(content),
                    )
                )
    return files


def land(archives: list[dict]) -> tuple[list[tuple], dict[str, bytes]]:
    """Extract archives in memory and return the per-member report and the resulting landing files."""
    rows, files, rows_by_target = [], {}, {}
    for archive in sorted(archives, key=lambda a: a["archive_id"]):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
            members = [
                (m.filename, zip_file.read(m))
                for m in zip_file.infolist()
                if not m.is_dir()
            ]
        except zipfile.BadZipFile:
            rows.append([archive["archive_id"], 0, None, None, "failed", None, None])
            continue
        batch_dir = f"{archive['feed']}/{archive['fetched_at']:%Y-%m-%dT%H:%M:%SZ}"
        for member_number, (name, content) in enumerate(members, 1):
            entity = entity_from_filename(name)
            row = [
                archive["archive_id"],
                member_number,
                name,
                entity,
                "skipped",
                None,
                len(content),
            ]
            if entity in ENTITY_NAMES:
                target = f"{batch_dir}/{posixpath.basename(name)}"
                if target in rows_by_target:
                    rows_by_target[target][4] = "overwritten"
                row[4:6], rows_by_target[target], files[target] = (
                    ("landed", target),
                    row,
                    content,
                )
            rows.append(row)
    return [tuple(row) for row in rows], files
