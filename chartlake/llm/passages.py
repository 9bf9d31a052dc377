"""Find all duplicate sliding windows of words without emitting a row per window.

A window's MinHash is the minimum hash of its shingles, which are half as long as the window.
Identical windows have the same MinHash, as do most adjacent ones. Adjacent windows that share it
form a minimizer span.

- A span with a unique MinHash contains no duplicate windows.
- A span identical to an earlier one contains only duplicate windows. This covers exact copies and
  the interior of long passages.
- Only the remaining spans, at passage boundaries, are compared window by window.

Each step groups by a hash, so the cost of a passage is linear in its number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import words
from chartlake.llm.places import RANGE_SCHEMA, to_document_ranges, with_range_text
from chartlake.llm.ranges import RANGE_COLUMNS, find_duplicate_ranges
from chartlake.llm.tasks import Batches, iter_chunks
from chartlake.operators.joins import skew_join
from chartlake.workspace import Store


def find_duplicate_passages(
    texts: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return byte ranges covering exactly the runs of ``window_size`` words that occurred earlier.

    ``texts`` has a unique ``doc_id`` and a nullable ``text``. Occurrences are ordered by id, then
    by position, and may overlap within a text. The returned ranges may also overlap.
    """

    def extract_spans(batches: Batches) -> Batches:
        return (
            _extract_minimizer_spans(chunk, window_size)
            for chunk in iter_chunks(batches)
        )

    def extract_windows(batches: Batches) -> Batches:
        return (_windows(chunk, window_size) for chunk in iter_chunks(batches))

    schema = f"{RANGE_SCHEMA}, digest long"
    spans = store(texts.mapInArrow(extract_spans, f"{schema}, min_hash long"))
    buckets = spans.groupBy("min_hash").count().where("count > 1").select("min_hash")
    colliding = store(skew_join(spans, store(buckets), ["min_hash"], "left_semi"))

    first_spans = colliding.groupBy("min_hash", "digest").agg(
        F.min(F.struct(*RANGE_COLUMNS)).alias("place")
    )
    multi_digest_buckets = (
        first_spans.groupBy("min_hash").count().where("count > 1").select("min_hash")
    )
    boundary_spans = skew_join(
        first_spans, multi_digest_buckets, ["min_hash"], "left_semi"
    ).select("place.*")
    windows = store(
        with_range_text(boundary_spans, texts, store).mapInArrow(
            extract_windows, schema
        )
    )
    return find_duplicate_ranges(colliding, "digest").union(
        find_duplicate_ranges(windows, "digest")
    )


class _WordIndex:
    """Word hashes and byte offsets for a batch of texts, indexed consecutively across the batch."""

    def __init__(self, rows: pa.RecordBatch):
        strings, offsets = words.split_words(pc.ascii_lower(rows["text"]))
        word_bytes = words.to_utf8_bytes(strings)
        self.hashes = words.RaggedArray(words.hash_strings(word_bytes), offsets)
        self._rows = rows
        self._text = words.to_utf8_bytes(rows["text"])
        self._starts = words.find_word_starts(self._text).values
        self._sizes = word_bytes.sizes()

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the starting word index of each window that fits within a single text."""
        text_ends = np.repeat(self.hashes.offsets[1:], self.hashes.sizes())
        return np.flatnonzero(text_ends - np.arange(len(text_ends)) >= window_size)

    def ranges(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.RecordBatch:
        """Convert inclusive ranges of word indices to byte ranges."""
        ends = self._starts[last_words] + self._sizes[last_words]
        return to_document_ranges(
            self._rows, self._text, self._starts[first_words], ends
        )


def _extract_minimizer_spans(docs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the range, ``digest`` and ``min_hash`` of each run of windows sharing a minimizer."""
    shingle_words = (window_size + 1) // 2
    last_shingle = window_size - shingle_words
    word_index = _WordIndex(docs)
    flat_hashes = words.RaggedArray(
        word_index.hashes.values, word_index.hashes.offsets[[0, -1]]
    )
    shingles = words.hash_ngrams(flat_hashes, shingle_words).values

    # A key's low 32 bits hold the shingle's first word index, so the minimum also gives its position.
    keys = shingles << 32 | np.arange(len(shingles), dtype=np.uint64)
    starts = word_index.window_starts(window_size)
    minimizers = (
        words.sliding_window_min(keys, last_shingle + 1)[starts].view(np.int64)
        & (1 << 32) - 1
    )
    is_first = np.diff(minimizers, prepend=-1) != 0
    is_last = np.diff(minimizers, append=-1) != 0
    first_starts = starts[is_first]
    last_starts = starts[is_last]

    # These three shingles cover the whole span.
    digests = (last_starts - first_starts).astype(np.uint64)
    for indices in (
        first_starts,
        first_starts + last_shingle,
        last_starts + last_shingle,
    ):
        digests = words.mix64(digests + shingles[indices])
    return (
        word_index.ranges(first_starts, last_starts + window_size - 1)
        .append_column("digest", pa.array(digests.view(np.int64)))
        .append_column(
            "min_hash", pa.array(shingles[minimizers[is_first]].view(np.int64))
        )
    )


def _windows(spans: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the document-relative byte range and ``digest`` of each window in ``spans``."""
    word_index = _WordIndex(spans)
    starts = word_index.window_starts(window_size)
    digests = words.hash_ngrams(word_index.hashes, window_size)
    local_ranges = word_index.ranges(starts, starts + window_size - 1)
    offsets = spans["start"].take(digests.owners())
    bounds = {bound: pc.add(local_ranges[bound], offsets) for bound in ("start", "end")}
    return pa.record_batch(
        {
            "doc_id": local_ranges["doc_id"],
            **bounds,
            "digest": digests.values.view(np.int64),
        }
    )
