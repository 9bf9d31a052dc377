"""Remove duplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of lines is hashed, and the minimum hash in each window becomes a fingerprint. Two
identical runs of sufficient length contain the same window, so they always share a fingerprint.
A run with fewer lines but many words must contain a long line, so long lines are fingerprinted too.
When frequent lines are to be removed, every line is fingerprinted, and the fingerprint count gives
its frequency. Positions that share a fingerprint are extended over the surrounding lines.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import deduplicate_by_key
from chartlake.llm.ranges import (
    index_range,
    find_duplicate_ranges,
    let,
    merge_ranges,
    remove_line_ranges,
)
from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.workspace import materialize_to_parquet, working_tables

_WHITE_SPACE = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    min_words: int = 51,
    min_copies: int | None = None,
) -> DataFrame:
    """Remove long duplicate runs of lines from ``text``, keeping the first occurrence.

    A run is long if it has at least ``min_lines`` lines or ``min_words`` words, so a repeated
    paragraph is removed on its own while a repeated heading is kept. If ``min_copies`` is set, any
    line that occurs at least that often across all documents is deduplicated regardless of length.

    Occurrences are ordered by ``doc_id``, then by position, and may overlap within a document.
    Lines are trimmed before comparison. Blank lines neither count towards a run nor interrupt it,
    and are removed if they fall inside one. ``gram_lines`` is the number of lines per fingerprint
    and affects only performance.

    ``removed`` lists the zero-based ranges of removed lines, and ``n_removed`` counts those lines.
    A null text stays null, and a text with all its lines removed becomes empty.
    """
    if min(min_lines, gram_lines, min_words) < 1:
        raise ValueError("min_lines, gram_lines and min_words must be positive")
    if min_copies is not None and min_copies < 2:
        raise ValueError("min_copies must be at least 2")
    gram_lines = min(gram_lines, min_lines)
    docs = deduplicate_by_key(docs)

    def compute_fingerprints(lines: Column) -> Column:
        minima = _winnowing_fingerprints(lines, min_lines, gram_lines)
        return F.concat(
            minima,
            _long_line_fingerprints(
                lines, min_lines - 1, 1 if min_copies else min_words
            ),
        )

    winnowed = let(_hashed_lines(), compute_fingerprints)
    with working_tables(docs.sparkSession) as store:
        fingerprints = store(
            docs.where("doc_id IS NOT NULL").select("doc_id", F.inline(winnowed))
        )
        duplicates = fingerprints.groupBy("fingerprint").count().where("count > 1")
        matched = skew_join(
            fingerprints, broadcast_if_small(store(duplicates)), ["fingerprint"]
        )
        extensions = _fingerprint_extensions(min_lines, min_words, min_copies)
        runs = store(matched.select("doc_id", F.inline(extensions)))
        removed = materialize_to_parquet(
            merge_ranges(find_duplicate_ranges(runs, "hashes"))
        )
    return remove_line_ranges(docs, removed)


def _hashed_lines() -> Column:
    """Return the ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = _word_count(line).alias("words")
        entry = F.struct(
            line_number.alias("number"), F.xxhash64(line).alias("hash"), word_count
        )
        return F.when(line != "", entry)

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return F.array_compact(F.transform(trimmed, to_line_struct))


def _word_count(line: Column) -> Column:
    """Count the words in a trimmed line.

    Most lines contain only single spaces, and counting those is cheaper than splitting.
    """
    needs_split = reduce(
        or_, map(line.contains, ["  ", *_WHITE_SPACE.replace(" ", "")])
    )
    space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return F.when(needs_split, F.size(F.split(line, r"\s+"))).otherwise(space_count + 1)


def _fingerprint(
    value: Column, lines: Column, index: Column, n_lines: int, lengths: range
) -> Column:
    """Build the ``fingerprint`` struct for the ``n_lines`` lines starting at ``index``.

    The struct also holds the run ``lengths`` to check, the context lines that such runs can span
    (``around``), and the fingerprint's first line number (``line``).
    """
    max_length = max(lengths, default=n_lines)
    context_start = F.greatest(index + n_lines - max_length, F.lit(0))
    return F.struct(
        value.alias("fingerprint"),
        F.slice(lines, context_start + 1, index + max_length - context_start).alias(
            "around"
        ),
        lines[index]["number"].alias("line"),
        F.lit(list(lengths)).cast("array<int>").alias("lengths"),
    )


def _winnowing_fingerprints(lines: Column, min_lines: int, gram_lines: int) -> Column:
    """Fingerprint each run of ``min_lines`` lines by its minimum n-gram hash."""
    window_size = min_lines - gram_lines + 1

    def hash_ngram(index: Column) -> Column:
        return F.xxhash64(F.slice(lines, index + 1, gram_lines).getField("hash"))

    def winnow(ngrams: Column) -> Column:
        def find_min_index(start: Column) -> Column:
            window = F.slice(ngrams, start + 1, window_size)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        def to_fingerprint(index: Column) -> Column:
            return _fingerprint(
                ngrams[index], lines, index, gram_lines, range(min_lines, min_lines + 1)
            )

        min_indices = F.transform(
            index_range(F.size(ngrams) - window_size + 1), find_min_index
        )
        return F.transform(F.array_distinct(min_indices), to_fingerprint)

    return let(
        F.transform(index_range(F.size(lines) - gram_lines + 1), hash_ngram), winnow
    )


def _long_line_fingerprints(lines: Column, max_lines: int, min_words: int) -> Column:
    """Fingerprint runs that have at least ``min_words`` words in at most ``max_lines`` lines.

    Any such run contains a line with at least ``min_words / max_lines`` words.
    """

    def to_fingerprint(line: Column, index: Column) -> Column:
        fingerprint = _fingerprint(
            line["hash"], lines, index, 1, range(1, max_lines + 1)
        )
        return F.when(line["words"].cast("long") * max_lines >= min_words, fingerprint)

    return F.array_compact(F.transform(lines, to_fingerprint))


def _fingerprint_extensions(
    min_lines: int, min_words: int, min_copies: int | None
) -> Column:
    """Enumerate every extension of a fingerprint to a long run, both backwards and forwards.

    Grouping the extensions finds the first occurrence of each without a pairwise comparison of
    positions. A longer match is a chain of overlapping extensions. A single-line run comes from
    that line's own fingerprint, whose ``count`` determines whether it is frequent enough to be
    removed like a long run.
    """

    def slice_runs(length: Column) -> Column:
        starts = index_range(F.size("around") - length + 1)
        return F.transform(starts, lambda start: F.slice("around", start + 1, length))

    def is_eligible(run: Column) -> Column:
        word_count = F.aggregate(
            run["words"], F.lit(0), lambda total, count: total + count
        )
        is_frequent = (
            (F.size(run) == 1) & (F.col("count") >= min_copies) if min_copies else False
        )
        return (F.size(run) == min_lines) | (word_count >= min_words) | is_frequent

    def to_range_struct(run: Column) -> Column:
        start = run[0]["number"]
        end = F.element_at(run, -1)["number"] + 1
        return F.struct(
            run["hash"].alias("hashes"), start.alias("start"), end.alias("end")
        )

    runs = F.flatten(F.transform("lengths", slice_runs))
    candidates = F.filter(
        runs, lambda run: F.array_contains(run["number"], F.col("line"))
    )
    return F.transform(F.filter(candidates, is_eligible), to_range_struct)
