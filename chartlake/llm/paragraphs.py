"""Remove near-duplicate paragraphs using MinHash LSH.

Paragraph-level similarity misses a passage copied into the middle of other text, so duplicate
passages are also detected using a sliding-window MinHash (see ``passages``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import sketches, words
from chartlake.llm.documents import semi_join, deduplicate_by_key
from chartlake.llm.linking import cluster_similar_sets
from chartlake.llm.passages import find_duplicate_passages
from chartlake.llm.places import RANGE_SCHEMA, to_document_ranges, with_range_text
from chartlake.llm.ranges import (
    RANGE_COLUMNS,
    merge_ranges,
    with_ranges,
    remove_byte_ranges,
)
from chartlake.llm.tasks import Batches, iter_chunks, text_job
from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.workspace import materialize_to_parquet


def remove_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 20,
    passage_words: int | None = 51,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_miss: float = 1e-3,
    max_coordinates: int = 96,
    least_words: int | None = None,
) -> DataFrame:
    """Remove near-duplicate paragraphs and duplicate passages from ``text``.

    A paragraph is a line, or a block of adjacent lines that each have under ``min_words`` words;
    blank lines do not end a block. Either must have at least ``least_words`` words (default:
    ``min_words``). With a lower value, a short line is compared both alone and within its block.

    Paragraphs are linked, including within a document, if the Jaccard similarity of their shingles
    of ``shingle_words`` words is at least ``threshold``. There are no false positives, and the
    false negative probability at the threshold is at most ``max_miss``. Each connected component
    keeps its first paragraph, ordered by ``doc_id`` and position.

    Any run of ``passage_words`` words with an earlier occurrence is also removed, regardless of
    line boundaries; None disables this. Like shingles, runs are compared after ASCII lowercasing.

    ``removed`` lists the removed UTF-8 byte ranges, and ``n_removed`` is their total length. A
    paragraph is removed together with its trailing newline. A null text stays null.
    """
    banding = sketches.tune_bands(threshold, max_miss, max_coordinates)
    docs = deduplicate_by_key(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )

    def sketch_paragraphs(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            paragraphs = _extract_paragraphs(chunk, min_words, least_words or min_words)
            yield sketches.sketch_batch(
                paragraphs, shingle_words, sketches.min_hashes, banding
            )

    with text_job(docs.sparkSession) as store:
        sketch_df = texts.mapInArrow(
            sketch_paragraphs, f"{RANGE_SCHEMA}, {sketches.SKETCH_SCHEMA}"
        )
        sketch_df = store(sketch_df.withColumn("id", F.monotonically_increasing_id()))
        ranges = sketch_df.select("id", *RANGE_COLUMNS)

        def get_shingles(ids: DataFrame) -> DataFrame:
            candidates = with_range_text(semi_join(ranges, ids), texts, store)
            return sketches.shingle_texts(candidates, shingle_words)

        components = cluster_similar_sets(sketch_df, get_shingles, threshold, store)
        members = store(
            components.union(
                components.selectExpr("component AS id", "component").distinct()
            )
        )
        clustered = store(skew_join(ranges, broadcast_if_small(members), ["id"]))
        duplicates = materialize_to_parquet(_find_duplicate_paragraphs(clustered))

    with text_job(docs.sparkSession) as store:
        if passage_words:
            duplicates = duplicates.union(
                find_duplicate_passages(texts, passage_words, store)
            )
        removed = materialize_to_parquet(merge_ranges(duplicates))
    deduped = F.when(
        F.col("n_removed") > 0, remove_byte_ranges(F.col("text"), F.col("removed"))
    )
    return with_ranges(docs, removed).withColumn("text", F.coalesce(deduped, "text"))


def _extract_paragraphs(
    docs: pa.RecordBatch, min_words: int, least_words: int
) -> pa.RecordBatch:
    """Return the byte range and ``text`` of each line and each block of short lines.

    Only those with at least ``least_words`` words are included.
    """
    text = words.to_utf8_bytes(docs["text"])
    line_offsets = np.union1d(
        text.offsets, np.flatnonzero(text.values == ord("\n")) + 1
    )
    n_words = words.find_word_starts(
        words.RaggedArray(text.values, line_offsets)
    ).sizes()
    non_blank = np.flatnonzero(n_words)
    starts = line_offsets[non_blank]
    ends = line_offsets[non_blank + 1]
    n_words = n_words[non_blank]
    word_offsets = np.append(0, np.cumsum(n_words))

    def build_paragraphs(
        first_lines: np.ndarray, last_lines: np.ndarray
    ) -> pa.RecordBatch:
        is_long_enough = (
            word_offsets[last_lines + 1] - word_offsets[first_lines] >= least_words
        )
        bounds = starts[first_lines[is_long_enough]], ends[last_lines[is_long_enough]]
        with_gaps = words.RaggedArray(
            text.values, np.append(np.column_stack(bounds), len(text.values))
        )
        contents = with_gaps.as_strings().take(np.arange(0, len(with_gaps), 2))
        return to_document_ranges(docs, text, *bounds).append_column("text", contents)

    is_short = n_words < min_words
    doc_indices = np.searchsorted(text.offsets, starts, "right")
    merges_with_next = (
        is_short[:-1] & is_short[1:] & (doc_indices[:-1] == doc_indices[1:])
    )
    transitions = np.diff(merges_with_next.astype(int), prepend=0, append=0)
    blocks = build_paragraphs(
        np.flatnonzero(transitions > 0), np.flatnonzero(transitions < 0)
    )
    line_indices = np.arange(len(n_words))
    return pa.concat_batches([build_paragraphs(line_indices, line_indices), blocks])


def _find_duplicate_paragraphs(clustered: DataFrame) -> DataFrame:
    """Return the ranges that lie entirely after the first range in their ``component``.

    A block can be similar to one of its own lines, in which case neither duplicates the other.
    """
    first_ranges = clustered.groupBy("component").agg(
        F.min(F.struct(*RANGE_COLUMNS)).alias("first")
    )
    members = skew_join(clustered, first_ranges, ["component"])
    return members.where("doc_id != first.doc_id OR start >= first.end").select(
        *RANGE_COLUMNS
    )
