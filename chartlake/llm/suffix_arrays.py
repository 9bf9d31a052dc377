"""Suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008) for one shard."""

from __future__ import annotations

import numpy as np

_INITIAL_DEPTH = 4


class SuffixArray:
    """Suffix array over ``starts``, sorted on the first ``depth`` bytes by prefix doubling.

    Each suffix must be at least ``depth`` bytes long. Ties are broken by position in the text.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self._depth = depth
        self._ranks = {1: text}
        length = min(_INITIAL_DEPTH, depth)
        keys = np.zeros(len(text), np.int64)
        for offset in range(length):
            keys = keys << 8 | _shift_left(text, offset)
        order, self._ranks[length] = _sort_and_rank(keys)
        while length < depth:
            ranks = self._ranks[length]
            step = min(length, depth - length)
            length += step
            keys = ranks.astype(np.int64) * len(text) + _shift_left(ranks, step)
            order, self._ranks[length] = _sort_and_rank(keys)
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        self.order = order[is_start[order]]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at the depth."""
        final_ranks = self._ranks[self._depth]
        lengths = np.full(len(left), self._depth)
        unequal = np.flatnonzero(final_ranks[left] != final_ranks[right])
        left = left[unequal]
        right = right[unequal]
        lcp = np.zeros(len(unequal), np.int64)
        steps = [length for length in reversed(self._ranks) if 1 < length < self._depth]
        for step in [*steps, *[1] * (_INITIAL_DEPTH - 1)]:
            ranks = self._ranks[step]
            lcp += step * (ranks[left + lcp] == ranks[right + lcp])
        lengths[unequal] = lcp
        return lengths

    def longest_previous_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and start of each suffix's longest earlier match, in suffix order.

        Among the suffixes that start earlier, the best match is one of the two nearest in suffix
        order: the previous or next smaller position. The first suffix in the text gets length 0.
        """
        lengths = np.zeros(len(self.order), np.int64)
        sources = self.order.copy()
        last = len(self.order) - 1
        next_smaller = last - find_previous_smaller(self.order[::-1])[::-1]
        for nearest in (find_previous_smaller(self.order), next_smaller):
            indices = np.flatnonzero(
                (nearest >= 0) & (nearest <= last) & (lengths < self._depth)
            )
            candidates = self.order[nearest[indices]]
            lcp = self.common_prefix(self.order[indices], candidates)
            is_longer = lcp > lengths[indices]
            lengths[indices[is_longer]], sources[indices[is_longer]] = (
                lcp[is_longer],
                candidates[is_longer],
            )
        return lengths, sources


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each value, or -1 if none exists.

    Values must be distinct. A sparse table is used to skip preceding blocks that contain no
    smaller value, starting with the widest block.
    """
    values = values.astype(np.int32)
    # minima[k][i] is the minimum of the 2^k values before index i, or -1 if there are fewer.
    minima = [np.concatenate([np.full(1, -1, np.int32), values])]
    while (width := 1 << len(minima) - 1) < len(values):
        next_level = minima[-1].copy()
        np.minimum(next_level[width:], minima[-1][:-width], out=next_level[width:])
        minima.append(next_level)
    positions = np.arange(len(values))
    for level in reversed(range(len(minima))):
        positions -= (minima[level][positions] > values) << level
    return positions - 1


def _shift_left(values: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([values[offset:], np.zeros(offset, values.dtype)])


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the keys and the dense rank of each key."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits < 64:
        # Sorting keys with the index packed into the low bits is several times faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        order = packed & (1 << index_bits) - 1
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return order, ranks
