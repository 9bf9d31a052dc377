"""Bloom filters that avoid shuffling rows whose keys cannot match any other row.

Only key hashes are shuffled to build a filter. The input rows are scanned several times, so they
should be file-backed and must be the same on every scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import skew_join, within_broadcast_threshold

KEY_HASH = "_key_hash"

_BLOOM_WORDS = 1 << 19
_WORD = f"pmod({KEY_HASH}, {_BLOOM_WORDS})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright({KEY_HASH}, {n}) & 63))" for n in (40, 46, 52)
)


def hash_key(key: Sequence[str]) -> Column:
    """Hash the key columns for a ``BloomFilter``. Null is treated as a regular value."""
    return F.xxhash64(*key).alias(KEY_HASH)


@dataclass(frozen=True)
class BloomFilter:
    """A filter matching every row whose ``hash_key`` is in ``hashes``, plus some false positives.

    It is broadcast as a table of at most half a million (word index, bits) pairs. Beyond a few
    million keys the false positive rate rises, which affects performance but not correctness.
    """

    hashes: DataFrame
    key: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter from all keys in ``rows``."""
        return cls(rows.select(hash_key(key)), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``rows``."""
        return cls(rows.groupBy(hash_key(key)).count().where("count > 1"), key)

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._where(rows, "=")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._where(rows, "!=")

    def _where(self, rows: DataFrame, comparison: str) -> DataFrame:
        words = self.hashes.groupBy(F.expr(_WORD).alias("_word"))
        bitmap = F.broadcast(
            words.agg(F.expr(f"bit_or({_BIT_MASK_EXPR})").alias("_bits"))
        )
        return (
            rows.select("*", hash_key(self.key))
            .join(bitmap, F.expr(f"{_WORD} = _word"), "left")
            .where(f"(~coalesce(_bits, 0L) & ({_BIT_MASK_EXPR})) {comparison} 0")
            .drop(KEY_HASH, "_word", "_bits")
        )


def filter_by_keys(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Perform a null-safe semi or anti ``skew_join``, shuffling only the rows that may match."""
    keys = other.select(*key)
    if within_broadcast_threshold(other):
        return skew_join(rows, keys, key, how, nulls_match=True)
    bloom_filter = BloomFilter.of_repeats(rows.select(*key).union(keys), key)
    candidate_keys = bloom_filter.caught(keys).distinct()
    joined = skew_join(
        bloom_filter.caught(rows), candidate_keys, key, how, nulls_match=True
    )
    return joined.union(bloom_filter.passed(rows)) if how == "left_anti" else joined
