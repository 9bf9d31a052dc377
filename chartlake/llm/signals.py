"""Text quality signals as column expressions, computed in one pass without shuffles or UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.llm.ranges import index_range, let

_WHITE_SPACE = " \t\n\v\f\r"
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 31


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts, all of which are 0 for a null or empty text.

    - ``n_words``: tokens delimited by ASCII whitespace; ``word_chars``: their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: uppercase letters.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(_WHITE_SPACE)) != ""
    )
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return let(
        words, lambda words: let(lines, lambda lines: build_signals(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n).

    Integers sort much faster than strings, so n-grams are first sorted by a truncated hash with the
    start index packed into the low bits. Only those with a duplicate hash are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1)
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)).cast(
                "int"
            )

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    keys = F.transform(index_range(F.size(words) - _WINDOW_WORDS + 1), encode_key)
    candidates = _filter_duplicate_prefixes(
        keys, lambda key: F.shiftright(key, _START_BITS)
    )
    repeated = _filter_duplicate_prefixes(
        F.transform(candidates, decode_key), lambda x: x.words
    )
    return let(F.sort_array(repeated.start), count_covered_words)


def _filter_duplicate_prefixes(
    values: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another. Values must sort by that prefix first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, i: Column) -> Column:
            prev_prefix, next_prefix = (
                prefix_fn(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (prefix_fn(value) == prev_prefix) | (prefix_fn(value) == next_prefix)

        return F.filter(sorted_values, has_duplicate)

    return let(F.sort_array(values), filter_sorted)
