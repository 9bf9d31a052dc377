"""Helpers for writing and reading small test tables and files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartlake.entities import BATCH_COLUMN, ENTITIES

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()

SCHEMAS = {
    **{
        f"raw_{e.name}": dict.fromkeys(e.columns, _TEXT) | {BATCH_COLUMN: _TIME}
        for e in ENTITIES
    },
    "landing_files": {"path": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "batch_ledger": {"feed": _TEXT, BATCH_COLUMN: _TEXT, "transformed_at": _TEXT},
    "source_archives": {
        "archive_id": pa.int64(),
        "feed": _TEXT,
        "fetched_at": _TIME,
        "content": pa.binary(),
    },
}


def utc(timestamp: str) -> datetime:
    """Parse a naive ISO 8601 timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(table_name, []), pa.schema(schema))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a data directory as a list of rows."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_folder(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write each file to its relative path under ``root``."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_folder(root: Path) -> dict[str, bytes]:
    """Return the content of every file under ``root``, keyed by relative path."""
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive, preserving the order of ``members``."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
