"""Versioned Parquet tables with atomic overwrites and upserts."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.concurrency import run_concurrently
from chartlake.operators.sieves import filter_by_keys
from chartlake.sources.folders import HadoopFolder
from chartlake.workspace import COMPACT_CODEC, working_tables

_COMMIT = "_commit.json"


@dataclass(frozen=True)
class _Commit:
    """The file manifest and metadata of one table version."""

    files: list[str]
    schema: dict
    high_water_mark: int | None
    tag: str | None


class StoredTable:
    """A table stored as Parquet files in numbered version folders, one per write.

    Each write ends with a commit listing the table's current files, so a read is a plain scan of
    those files. A failed job leaves the previous version readable, and files are never overwritten
    or deleted. Concurrent writers are not supported.

    ``mark`` is an integer expression whose maximum is stored in each commit as the high-water mark.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        mark: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._mark = mark
        self._folder = HadoopFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._last_commit() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._required_commit()
        return self._scan(commit.files, commit.schema)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the files that contain at least one of ``keys``."""
        commit = self._required_commit()
        return self._scan(self._files_with(keys, commit), commit.schema)

    def high_water_mark(self) -> int | None:
        """Return the maximum ``mark`` written or merged since the last ``replace``, or None."""
        commit = self._last_commit()
        return commit and commit.high_water_mark

    def last_tag(self) -> str | None:
        """Return the latest commit's tag, which lets a retried step detect that it already ran."""
        commit = self._last_commit()
        return commit and commit.tag

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the new snapshot."""
        version = self._next_write()
        schema = rows.schema.jsonValue()
        files = self._write(rows, version)
        snapshot = self._scan(files, schema)
        self._commit(
            version, _Commit(files, schema, self._greatest_mark(snapshot), tag)
        )
        return snapshot

    def merge(
        self, rows: DataFrame, remove_if: Column | None = None, tag: str | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Key comparison is null-safe.

        Rows matching ``remove_if`` delete their key instead. Only the key columns are scanned to
        find matches, and only files containing an incoming key are rewritten. Their unchanged rows
        are written to separate files, so cold rows eventually stop being rewritten.
        """
        if not self.key:
            raise ValueError(f"the table in {self.path} has no key to merge on")
        is_upsert = F.lit(True) if remove_if is None else ~remove_if.eqNullSafe(True)
        base_commit = self._last_commit()
        if base_commit is None:
            self.replace(rows.where(is_upsert), tag)
            return

        version = self._next_write()
        deletes_enabled = remove_if is not None
        with (
            working_tables(self.spark, COMPACT_CODEC)
            if deletes_enabled
            else nullcontext()
        ) as materialize:
            rows = materialize(rows) if deletes_enabled else rows
            files = self._write(rows.where(is_upsert), f"{version}/merged")
            incoming = (
                rows if deletes_enabled else self._scan(files, base_commit.schema)
            )
            touched_files, incoming_mark = run_concurrently(
                self.spark,
                partial(self._files_with, incoming, base_commit),
                partial(self._greatest_mark, incoming),
            )
            if touched_files:
                existing = self._scan(touched_files, base_commit.schema)
                unchanged = filter_by_keys(existing, incoming, self.key, "left_anti")
                files += self._write(unchanged, f"{version}/carried")
        files += sorted(set(base_commit.files) - set(touched_files))
        marks = {base_commit.high_water_mark, incoming_mark} - {None}
        self._commit(
            version, _Commit(files, base_commit.schema, max(marks, default=None), tag)
        )

    def superseded_files(self) -> list[str]:
        """List the files referenced only by older commits, for cleanup by a retention policy."""
        *old_manifests, current_manifest = [
            [],
            *(c.files for c in map(self._commit_of, self._writes()) if c),
        ]
        return [
            f"{self.path}/{file}"
            for file in sorted(set().union(*old_manifests) - set(current_manifest))
        ]

    def _files_with(self, keys: DataFrame, commit: _Commit) -> list[str]:
        keys_by_file = self._scan(commit.files, commit.schema).select(
            *self.key, "_metadata.file_name"
        )
        matched_files = (
            filter_by_keys(keys_by_file, keys, self.key, "left_semi")
            .select("file_name")
            .distinct()
        )
        file_names = {row.file_name for row in matched_files.collect()}
        return [file for file in commit.files if posixpath.basename(file) in file_names]

    def _scan(self, files: Sequence[str], schema: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*(f"{self.path}/{file}" for file in files))

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        rows.write.parquet(f"{self.path}/{folder}", compression=COMPACT_CODEC)
        return [f"{folder}/{name}" for name in self._folder.data_files(folder)]

    def _greatest_mark(self, rows: DataFrame) -> int | None:
        return None if self._mark is None else rows.agg(F.max(self._mark)).first()[0]

    def _commit(self, version: str, commit: _Commit) -> None:
        self._folder.write_text(f"{version}/{_COMMIT}", json.dumps(asdict(commit)))

    def _writes(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdecimal()]

    def _next_write(self) -> str:
        return f"{max(map(int, self._writes()), default=0) + 1:09d}"

    def _commit_of(self, version: str) -> _Commit | None:
        if not self._folder.has(f"{version}/{_COMMIT}"):
            return None
        return _Commit(**json.loads(self._folder.read_text(f"{version}/{_COMMIT}")))

    def _last_commit(self) -> _Commit | None:
        return next(filter(None, map(self._commit_of, reversed(self._writes()))), None)

    def _required_commit(self) -> _Commit:
        if commit := self._last_commit():
            return commit
        raise FileNotFoundError(f"no table has been stored in {self.path}")
