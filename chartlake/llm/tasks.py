"""Helpers that keep task memory usage low regardless of partition size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from chartlake.session import SMALL_ARROW_BATCHES, default_settings
from chartlake.workspace import Store, working_tables

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20


@contextmanager
def text_job(spark: SparkSession) -> Iterator[Store]:
    """Open ``working_tables`` with small Arrow batches, unless the session overrides the size."""
    with default_settings(spark, SMALL_ARROW_BATCHES), working_tables(spark) as store:
        yield store


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``chunk_bytes`` of text each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    )


def iter_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split a task's batches into chunks by ``text`` size to keep intermediate arrays small."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
