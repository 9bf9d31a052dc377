"""Helpers for merging and removing half-open ranges of a document's lines or bytes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import join_results
from chartlake.operators.joins import skew_join

RANGE_COLUMNS = ["doc_id", "start", "end"]

_RANGES_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def find_duplicate_ranges(ranges: DataFrame, cluster_col: str) -> DataFrame:
    """Return all but each cluster's first range in corpus order. Expects materialized input."""
    position = F.struct("doc_id", "start")
    clusters = ranges.groupBy(cluster_col).agg(
        F.min(position).alias("first"), F.count("*").alias("size")
    )
    members = skew_join(ranges, clusters.where("size > 1"), [cluster_col])
    return members.where(position != F.col("first")).select(*RANGE_COLUMNS)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``removed`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = ranges.withColumn("opens", F.col("start") > max_prev_end).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    bounds = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = with_run_ids.groupBy("doc_id", "run").agg(bounds.alias("bounds"))
    merged = F.sort_array(F.collect_list("bounds")).cast(_RANGES_TYPE)
    return runs.groupBy("doc_id").agg(merged.alias("removed"))


def with_ranges(docs: DataFrame, merged_ranges: DataFrame) -> DataFrame:
    """Join the materialized ``merge_ranges`` output and add its total length as ``n_removed``."""
    removed = F.coalesce("removed", F.array().cast(_RANGES_TYPE))
    length = F.aggregate(
        removed, F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return join_results(docs, merged_ranges).withColumns(
        {"removed": removed, "n_removed": length}
    )


def remove_line_ranges(docs: DataFrame, merged_ranges: DataFrame) -> DataFrame:
    """Attach line ranges using ``with_ranges`` and remove those lines from ``text``."""

    def drop_lines(lines: Column) -> Column:
        parts = _slice_outside_ranges(
            F.col("removed"), F.size(lines), partial(F.slice, lines)
        )
        return F.array_join(F.flatten(parts), "\n")

    cleaned_text = F.when(
        F.col("n_removed") > 0, let(F.split("text", "\n"), drop_lines)
    )
    return with_ranges(docs, merged_ranges).withColumn(
        "text", F.coalesce(cleaned_text, "text")
    )


def remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove UTF-8 byte ranges from ``text``. The ranges must be sorted and disjoint."""

    def drop_bytes(data: Column) -> Column:
        parts = _slice_outside_ranges(
            ranges, F.length(data), partial(F.substring, data)
        )
        return F.array_join(parts.cast("array<string>"), "")

    return let(text.cast("binary"), drop_bytes)


def _slice_outside_ranges(
    ranges: Column, size: Column, slice_fn: Callable[..., Column]
) -> Column:
    """Apply the 1-based ``slice_fn(position, length)`` before, between and after the ranges."""
    starts = F.array_prepend(ranges.getField("end"), 0)
    ends = F.array_append(ranges.getField("start"), size)
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))
