"""Extract ZIP archives from a binary column, streaming members instead of buffering them."""

from __future__ import annotations

import io
import lzma
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from chartlake.sources.files import Batches, TaskFolder
from chartlake.sources.folders import HadoopFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILED_ARCHIVE = 0
EMPTY_ARCHIVE = -1

_READ_BYTES = 1 << 20
# Exceptions the standard library raises for corrupt, encrypted or non-ZIP content.
_UNPACKING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _CorruptArchiveError(Exception):
    """Raised when an archive is unreadable, to distinguish this from output write errors."""


def unpack_members(
    archives_df: DataFrame, entities: Collection[str], root: str
) -> DataFrame:
    """Return one row per file in each archive, numbered from 1 in archive order.

    As a side effect, files for ``entities`` are written to ``root/<archive_id>-<member_number>``,
    so each archive is extracted once, by the task that reads it. An archive that cannot be fully
    extracted yields a single row numbered ``FAILED_ARCHIVE``; one with no files yields a single row
    numbered ``EMPTY_ARCHIVE``.
    """
    uri = HadoopFolder(archives_df.sparkSession, root).uri
    schema = pa.schema(
        {
            "archive_id": pa.int64(),
            "member_number": pa.int32(),
            "member_name": pa.string(),
            "size_bytes": pa.int64(),
        }
    )

    def unpack_partition(batches: Batches) -> Batches:
        folder = TaskFolder(uri)
        for batch in batches:
            rows = []
            for archive_id, content in zip(
                batch["archive_id"].to_pylist(), batch["content"]
            ):
                try:
                    members = list(
                        _unpack_archive(archive_id, content.as_py(), entities, folder)
                    )
                except _CorruptArchiveError:
                    members = [(FAILED_ARCHIVE, None, None)]
                rows += [
                    (archive_id, *member)
                    for member in members or [(EMPTY_ARCHIVE, None, None)]
                ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema)

    return archives_df.select("archive_id", "content").mapInArrow(
        unpack_partition,
        "archive_id long, member_number int, member_name string, size_bytes long",
    )


def _unpack_archive(
    archive_id: int,
    content: bytes | None,
    entities: Collection[str],
    folder: TaskFolder,
) -> Iterator[tuple[int, str, int]]:
    """Yield each file's number, name and size, extracting files for ``entities`` to ``folder``.

    Every file is read in full to verify its checksum.
    """
    with _translate_archive_errors():
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    files = (
        member for member in archive.infolist() if not member.filename.endswith("/")
    )
    for member_number, member in enumerate(files, 1):
        if (
            posixpath.splitext(posixpath.basename(member.filename))[0].lower()
            in entities
        ):
            with folder.create(f"{archive_id}-{member_number}") as file:
                size = sum(map(file.write, _read_member_chunks(archive, member)))
        else:
            size = sum(map(len, _read_member_chunks(archive, member)))
        yield member_number, member.filename, size


def _read_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    with _translate_archive_errors(), archive.open(member) as stream:
        yield from iter(lambda: stream.read(_READ_BYTES), b"")


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    try:
        yield
    except _UNPACKING_ERRORS as error:
        raise _CorruptArchiveError from error
