"""Exact substring deduplication using sharded suffix arrays and longest previous factors (LPF).

A window is a substring of ``min_bytes`` bytes, and its anchor (minimizer) is the minimum hash of
its shorter substrings. Identical windows have the same anchor, so sharding suffixes by anchor loses
no matches. Consecutive windows usually share an anchor and are shuffled together as one segment.

Identical segments are deduplicated to their first occurrence, and bytes are shuffled only for those
whose anchor still repeats. If a skewed anchor has too many bytes for one shard, its segments are
split again using longer anchors, up to whole windows, so shard size does not grow with the corpus.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm import words
from chartlake.llm.documents import semi_join, deduplicate_by_key
from chartlake.llm.ranges import (
    RANGE_COLUMNS,
    let,
    merge_ranges,
    with_ranges,
    remove_byte_ranges,
)
from chartlake.llm.suffix_arrays import SuffixArray
from chartlake.llm.tasks import Batches, iter_chunks, text_job
from chartlake.operators.joins import skew_join
from chartlake.operators.partitioning import repartition_across_cores
from chartlake.workspace import Store, materialize_to_parquet

_BLOCK_BYTES = 1 << 15
_ANCHOR_REFINEMENT = 24


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    shard_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or at a lower offset in the
    same document, where the two may overlap. If ``keep_first`` is false, the first occurrence is
    removed too. Texts are compared as UTF-8 bytes, matches never span documents, and all matches
    are computed on the original input.

    - ``removed``: the merged ranges of removed bytes; ``n_removed``: their total length.
    - ``kept``: the remaining bytes, empty for a null text.
    - ``text``: the remaining text, preserving any character that a range only partly covers.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = deduplicate_by_key(docs)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sources = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.lit(0).alias("start"), text_bytes.alias("text")
    )
    with text_job(docs.sparkSession) as store:
        repeated_ranges = _find_repeated_ranges(
            sources, min_bytes, keep_first, shard_bytes, store
        )
        merged_ranges = materialize_to_parquet(merge_ranges(repeated_ranges))

    has_removals = F.col("n_removed") > 0
    remaining_bytes = remove_byte_ranges(F.col("text"), F.col("removed")).cast("binary")
    cleaned_text = remove_byte_ranges(
        F.col("text"),
        let(text_bytes, partial(_trim_to_char_boundaries, F.col("removed"))),
    )
    return with_ranges(docs, merged_ranges).withColumns(
        {
            "kept": F.when(has_removals, remaining_bytes).otherwise(text_bytes),
            "text": F.when(has_removals, cleaned_text).otherwise(F.col("text")),
        }
    )


def _find_repeated_ranges(
    sources: DataFrame, min_bytes: int, keep_first: bool, shard_bytes: int, store: Store
) -> DataFrame:
    """Return unmerged ranges to remove. Each source is a document's ``text`` from ``start`` on."""
    range_dfs = []
    choices = min_bytes - min_bytes // 4
    while True:
        segments = store(
            _filter_repeated_anchors(
                store(_split_into_segments(sources, min_bytes, choices))
            )
        )
        distinct_segments = store(_deduplicate_segments(segments))
        range_dfs.append(_get_duplicate_ranges(segments, distinct_segments, keep_first))
        candidates = store(
            _with_segment_text(
                _get_candidate_segments(distinct_segments), sources, store
            )
        )
        is_skewed = (F.col("load") > shard_bytes) & F.lit(choices > 1)
        range_dfs.append(
            store(
                _matches(
                    candidates.where(~is_skewed), min_bytes, keep_first, shard_bytes
                )
            )
        )
        sources = candidates.where(is_skewed).select("doc_id", "start", "text")
        if sources.isEmpty():
            return reduce(DataFrame.union, range_dfs)
        choices = max(choices // _ANCHOR_REFINEMENT, 1)


def _split_into_segments(sources: DataFrame, min_bytes: int, choices: int) -> DataFrame:
    """Split the sources into segments, with ``choices`` candidate anchor positions per window.

    ``echoes`` flags a segment whose anchor repeats within it, meaning that it may match itself.
    """

    def split_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            text = words.to_utf8_bytes(chunk["text"])
            anchors, anchor_hits = _compute_anchors(text.values, min_bytes, choices)
            rows, starts, stops = _find_anchor_runs(anchors, text.offsets, min_bytes)
            ends = stops + min_bytes - 1
            view, spans = memoryview(text.values), zip(starts.tolist(), ends.tolist())
            digests = [
                xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans
            ]
            source_starts = chunk["start"].to_numpy()[rows]
            offset_deltas = source_starts - text.offsets[rows]
            yield pa.record_batch(
                {
                    "anchor": anchors[starts].view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "echoes": anchor_hits.searchsorted(stops)
                    > anchor_hits.searchsorted(starts, "right"),
                    "doc_id": chunk["doc_id"].take(rows),
                    "start": (starts + offset_deltas).astype(np.int32),
                    "end": (ends + offset_deltas).astype(np.int32),
                    "origin": source_starts,
                }
            )

    schema = "anchor long, digest long, echoes boolean, doc_id long, start int, end int, origin int"
    return sources.mapInArrow(split_batches, schema)


def _compute_anchors(
    data: np.ndarray, min_bytes: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's rolling-hash anchor and the indices of windows that end in theirs."""
    anchor_length = min_bytes - choices + 1
    block_length = _BLOCK_BYTES + min_bytes - 1
    weights, inverse_weights = words.compute_rolling_hash_weights(block_length)
    byte_hashes = words.mix64(weights[:256])
    anchors = np.empty(max(len(data) - min_bytes + 1, 0), np.uint64)
    ends_in_anchor = np.empty(len(anchors), bool)
    for start in range(0, len(anchors), _BLOCK_BYTES):
        block = data[start : start + block_length]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(byte_hashes.take(block) * weights[: len(block)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * inverse_weights[: len(prefix_sums) - anchor_length]
        minima = words.sliding_window_min(hashes, choices)
        anchors[start : start + _BLOCK_BYTES] = minima
        ends_in_anchor[start : start + _BLOCK_BYTES] = minima == hashes[choices - 1 :]
    return anchors, np.flatnonzero(ends_in_anchor)


def _find_anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and exclusive end of each run of same-anchor windows within a text.

    Periodic text produces unbounded runs, so long runs are split.
    """
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds, max_run = (
        np.unique(np.concatenate([changes, offsets, window_ends])),
        2 * min_bytes,
    )
    long_runs = np.flatnonzero(np.diff(bounds) > max_run)
    split_points = [
        np.arange(bounds[i] + max_run, bounds[i + 1], max_run) for i in long_runs
    ]
    bounds = np.sort(np.concatenate([bounds, *split_points]))
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_within_text = bounds[:-1] < window_ends[rows]
    return rows[is_within_text], bounds[:-1][is_within_text], bounds[1:][is_within_text]


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    anchors = (
        segments.groupBy("anchor").agg(_is_repeated().alias("recurs")).where("recurs")
    )
    return skew_join(segments, anchors.select("anchor"), ["anchor"], "left_semi")


def _is_repeated() -> Column:
    return (F.count("*") > 1) | F.bool_or("echoes")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment; ``has_copies`` flags those with duplicates."""
    first = F.min(F.struct("doc_id", "start", "end", "origin", "echoes")).alias("first")
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        first, (F.count("*") > 1).alias("has_copies")
    )
    return distinct_segments.select("anchor", "digest", "has_copies", "first.*")


def _get_duplicate_ranges(
    segments: DataFrame, distinct_segments: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the ranges of duplicate segments, excluding first occurrences if ``keep_first``."""
    position = F.struct("doc_id", "start")
    first_occurrences = distinct_segments.where("has_copies").select(
        "anchor", "digest", position.alias("first")
    )
    duplicates = skew_join(segments, first_occurrences, ["anchor", "digest"])
    return (
        duplicates.where(position != F.col("first")) if keep_first else duplicates
    ).select(*RANGE_COLUMNS)


def _get_candidate_segments(distinct_segments: DataFrame) -> DataFrame:
    """Return the segments that may still match, with their anchor's total bytes as ``load``."""
    total_bytes = F.sum(F.col("end") - F.col("start")).alias("load")
    anchors = (
        distinct_segments.groupBy("anchor")
        .agg(_is_repeated().alias("recurs"), total_bytes)
        .where("recurs")
    )
    return skew_join(distinct_segments, anchors.drop("recurs"), ["anchor"])


def _with_segment_text(
    segments: DataFrame, sources: DataFrame, store: Store
) -> DataFrame:
    """Add each segment's ``text``, sliced from its source."""
    segment_list = F.collect_list(F.struct("anchor", "load", "start", "end")).alias(
        "segments"
    )
    by_source = store(segments.groupBy("doc_id", "origin").agg(segment_list))
    sources = sources.withColumnRenamed("start", "origin")
    joined = semi_join(sources, by_source.drop("segments")).join(
        by_source, ["doc_id", "origin"]
    )

    def with_text(segment: Column) -> Column:
        position = segment.start - F.col("origin") + 1
        length = segment.end - segment.start
        return segment.withField("text", F.substring("text", position, length))

    return joined.select("doc_id", F.inline(F.transform("segments", with_text)))


def _matches(
    segments: DataFrame, min_bytes: int, keep_first: bool, shard_bytes: int
) -> DataFrame:
    """Find the repeated ranges among segments that share an anchor."""

    def match_batches(batches: Batches) -> Batches:
        for shard in _iter_shards(batches, shard_bytes):
            yield _find_repeats_in_shard(shard, min_bytes, keep_first)

    partitioned = repartition_across_cores(
        segments.select("anchor", "doc_id", "start", "text"), "anchor"
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        match_batches, "doc_id long, start int, end int"
    )


def _iter_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Group anchor-sorted segments into shards without splitting an anchor across shards."""
    carryover: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, shard_bytes):
        pending = pa.concat_batches([*carryover, chunk])
        anchors = pending["anchor"].to_numpy()
        last_anchor_start = int(anchors.searchsorted(anchors[-1]))
        if last_anchor_start:
            yield pending[:last_anchor_start]
        carryover = [pending[last_anchor_start:]]
    yield from carryover


def _find_repeats_in_shard(
    shard: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> pa.RecordBatch:
    """Find the repeated ranges in a shard, with its segments concatenated in corpus order.

    A window is a duplicate if its longest previous factor covers it entirely. A window's first
    occurrence is the source position of its second occurrence's factor.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text = words.to_utf8_bytes(shard["text"])
    bytes_left = np.repeat(text.offsets[1:], text.sizes()) - np.arange(len(text.values))
    suffix_array = SuffixArray(
        text.values, np.flatnonzero(bytes_left >= min_bytes), min_bytes
    )
    lpf_lengths, lpf_sources = suffix_array.longest_previous_factors()

    is_repeat = np.zeros(len(text.values), bool)
    is_repeat[suffix_array.order[lpf_lengths == min_bytes]] = True
    if not keep_first:
        is_repeat[lpf_sources[lpf_lengths == min_bytes]] = True
    run_continues = is_repeat & np.roll(is_repeat, -1) & (bytes_left > min_bytes)
    run_starts = np.flatnonzero(is_repeat & ~np.roll(run_continues, 1))
    run_ends = np.flatnonzero(is_repeat & ~run_continues)
    rows = np.searchsorted(text.offsets, run_starts, "right") - 1
    offset_deltas = shard["start"].to_numpy()[rows] - text.offsets[rows]
    starts = run_starts + offset_deltas
    ends = run_ends + min_bytes + offset_deltas
    columns = [
        shard["doc_id"].take(rows),
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.record_batch(columns, names=RANGE_COLUMNS)


def _trim_to_char_boundaries(ranges: Column, data: Column) -> Column:
    """Shrink the ranges to UTF-8 character boundaries, dropping any that become empty."""

    def find_boundary(offset: Column, direction: int) -> Column:
        *candidates, fallback = (offset + direction * distance for distance in range(4))
        return F.coalesce(
            *(F.when(is_char_boundary(pos), pos) for pos in candidates), fallback
        )

    def is_char_boundary(offset: Column) -> Column:
        return ~F.substring(data, offset + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))

    def trim_range(span: Column) -> Column:
        return F.struct(
            find_boundary(span.start, 1).alias("start"),
            find_boundary(span.end, -1).alias("end"),
        )

    return F.filter(F.transform(ranges, trim_range), lambda span: span.start < span.end)
