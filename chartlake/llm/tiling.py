"""Greedy string tiling of two token sequences with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import numpy as np

from chartlake.llm.words import compute_rolling_hash_weights

Tile = tuple[int, int, int]

_INITIAL_SEARCH_LENGTH = 16


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Return the tiles as (pattern start, text start, length) tuples, longest first.

    The longest common run of unmarked tokens becomes a tile and is marked in both sequences, until
    no run of at least ``min_match`` tokens remains. Ties are broken by pattern position, then text
    position. Searching for long runs first avoids examining their many shorter submatches.
    """
    left, right = _Tokens(pattern), _Tokens(text)
    tiles: list[Tile] = []
    search_length = max(min_match, min(_INITIAL_SEARCH_LENGTH, len(pattern)))
    while True:
        matches = _find_maximal_matches(left, right, search_length)
        if not matches:
            if search_length == min_match:
                return tiles
            search_length = max(min_match, search_length // 2)
        for left_pos, right_pos, length in sorted(
            matches, key=lambda match: (-match[2], match)
        ):
            if not (
                left.is_free(left_pos, length) and right.is_free(right_pos, length)
            ):
                # The unmarked part of this match may be longer than the next one, so search again.
                break
            left.mark(left_pos, length)
            right.mark(right_pos, length)
            tiles.append((left_pos, right_pos, length))


class _Tokens:
    """Token hashes, with the length of the unmarked run starting at each position."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.free_run = np.arange(len(values), 0, -1)
        weights, self._unweights = compute_rolling_hash_weights(len(values))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * weights)]
        )

    def is_free(self, start: int, length: int) -> bool:
        return self.free_run[start] >= length

    def mark(self, start: int, length: int) -> None:
        self.free_run[start : start + length] = 0
        np.minimum(
            self.free_run[:start], np.arange(start, 0, -1), out=self.free_run[:start]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each unmarked window of ``length`` tokens."""
        starts = np.flatnonzero(self.free_run >= length)
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts])
            * self._unweights[starts],
        )


def _find_maximal_matches(left: _Tokens, right: _Tokens, min_length: int) -> list[Tile]:
    """Return the common unmarked runs of at least ``min_length`` tokens that cannot be extended."""
    left_starts, left_hashes = left.windows(min_length)
    right_starts, right_hashes = right.windows(min_length)
    order = np.argsort(right_hashes)
    lows = np.searchsorted(right_hashes, left_hashes, "left", order)
    highs = np.searchsorted(right_hashes, left_hashes, "right", order)

    matches = []
    for window in np.flatnonzero(lows < highs):
        left_pos = int(left_starts[window])
        hits = right_starts[order[lows[window] : highs[window]]]
        if left_pos and left.is_free(left_pos - 1, 1):
            previous_equal = right.values[hits - 1] == left.values[left_pos - 1]
            hits = hits[~(previous_equal & (hits > 0) & (right.free_run[hits - 1] > 0))]
        for right_pos in hits.tolist():
            limit = int(min(left.free_run[left_pos], right.free_run[right_pos]))
            mismatches = (
                left.values[left_pos : left_pos + limit]
                != right.values[right_pos : right_pos + limit]
            )
            match_length = int(mismatches.argmax()) if mismatches.any() else limit
            if match_length >= min_length:
                matches.append((left_pos, right_pos, match_length))
    return matches
