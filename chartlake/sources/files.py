"""List, read and write plain files from Spark tasks.

Spark cannot write a file under a chosen name, and its listings skip empty files and names that
start with a dot or an underscore. This module represents files as DataFrame rows, so ordinary
filters and joins determine which files are opened.
"""

from __future__ import annotations

import io
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.partitioning import repartition_across_cores
from chartlake.sources.folders import HadoopFolder
from chartlake.sources.literals import literal_table

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ENTRY_SCHEMA = "path string, size long"
_WRITE_BUFFER_BYTES = 1 << 16
# Dot segments are stored percent-encoded to prevent path traversal.
_ESCAPES = {".": "%2E", "..": "%2E%2E"}
_UNESCAPES = {escaped: segment for segment, escaped in _ESCAPES.items()}


class TaskFolder:
    """Executor-side access to a folder. All paths are relative and confined to that folder."""

    def __init__(self, uri: str):
        self._system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._root = root.rstrip("/")

    def entries(self, folder: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each entry in ``folder``. The size is None for subfolders."""
        selector = fs.FileSelector(
            self._full(folder), allow_not_found=True, recursive=recursive
        )
        for entry in self._system.get_file_info(selector):
            segments = entry.path[len(self._root) + 1 :].split("/")
            yield "/".join(
                _UNESCAPES.get(segment, segment) for segment in segments
            ), entry.size

    def open(self, path: str) -> BinaryIO:
        """Open a file for random-access reading."""
        return io.BufferedReader(self._system.open_input_file(self._full(path)))

    def write(self, path: str, content: BinaryIO) -> None:
        """Write ``content`` to a file atomically, using ``create``."""
        with self.create(path) as file:
            shutil.copyfileobj(content, file)

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Open a file for writing. The write is atomic, even if the task is retried."""
        target = self._full(path)
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        self._system.create_dir(folder)
        with self._system.open_output_stream(
            temp_path, None, _WRITE_BUFFER_BYTES
        ) as file:
            yield file
        self._system.move(temp_path, target)

    def move(self, path: str, new_path: str) -> None:
        """Move a file, unless a previous task attempt has already moved it."""
        source, target = self._system.get_file_info(
            [self._full(path), self._full(new_path)]
        )
        if source.is_file or not target.is_file:
            self._system.create_dir(posixpath.dirname(target.path))
            self._system.move(source.path, target.path)

    def _full(self, path: str) -> str:
        segments = (
            _ESCAPES.get(segment, segment) for segment in path.split("/") if segment
        )
        return "/".join([self._root, *segments])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``path`` and ``size`` of every file, listing subfolders in parallel."""
    uri = HadoopFolder(spark, root).uri
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(batches: Batches) -> Batches:
            folder = TaskFolder(uri)
            for batch in batches:
                yield batch.filter(batch["size"].is_valid()).cast(schema)
                for path in batch.filter(batch["size"].is_null())["path"].to_pylist():
                    if children := list(folder.entries(path, recursive)):
                        yield pa.record_batch(list(zip(*children)), schema)

        return entries.mapInArrow(list_partition, _ENTRY_SCHEMA)

    top_level = expand_folders(
        literal_table(spark, [{"path": ""}], _ENTRY_SCHEMA), recursive=False
    )
    return expand_folders(
        repartition_across_cores(top_level, "path"), recursive=True
    ).where("size IS NOT NULL")


def move_files(moves: DataFrame, root: str) -> None:
    """Move each file from the relative path in the first column to the one in the second."""
    uri = HadoopFolder(moves.sparkSession, root).uri

    def move_partition(batches: Batches) -> Batches:
        folder = TaskFolder(uri)
        for batch in batches:
            for move in batch.to_pylist():
                folder.move(**move)
            yield batch.select(["path"])

    df = repartition_across_cores(moves.toDF("path", "new_path"), "path")
    df.mapInArrow(move_partition, "path string").write.save(
        format="noop", mode="append"
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its relative ``path``."""
    uri = HadoopFolder(files.sparkSession, root).uri

    def write_partition(batches: Batches) -> Batches:
        folder = TaskFolder(uri)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                folder.write(path.as_py(), pa.BufferReader(content.as_buffer()))
            yield batch.select(["path"])

    df = files.select("path", F.col("content").cast("binary"))
    df.mapInArrow(write_partition, "path string").write.save(
        format="noop", mode="append"
    )
