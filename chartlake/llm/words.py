"""Words and word n-grams of a batch of texts as flat NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

_VECTORIZED_BYTES = 32


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def as_strings(self) -> pa.Array:
        """Rows of bytes as texts."""
        buffers = map(pa.py_buffer, (self.offsets, self.values))
        return pa.LargeStringArray.from_buffers(len(self), *buffers)

    def as_sets(self) -> RaggedArray:
        """Each row sorted and without repeats."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in ordered:
            row.sort()
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_new[self.offsets] = True
        return ordered.where(is_new[:-1])


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of each text."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs between ASCII white space, and the index of each text's first one."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    filled = np.flatnonzero(pc.binary_length(pieces.values).to_numpy())
    words = (
        pieces.values
        if len(filled) == len(pieces.values)
        else pieces.values.take(filled)
    )
    return words, np.searchsorted(filled, pieces.offsets.to_numpy())


def find_word_starts(text: RaggedArray) -> RaggedArray:
    """For each row of bytes, where in ``values`` the words of ``split_words`` begin."""
    is_space = (text.values == 32) | (text.values >= 9) & (text.values <= 13)
    follows_gap = np.append(True, is_space)
    follows_gap[text.offsets] = True
    starts = np.flatnonzero(follows_gap[:-1] & ~is_space)
    return RaggedArray(starts, np.searchsorted(starts, text.offsets))


def normalise_text(texts: pa.Array, digits: bool = True) -> pa.Array:
    """Lower-cased, with spaces for all but letters, their accents and, if wanted, digits."""
    other_non_ascii = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
    text = to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), other_non_ascii, " ")
    )
    is_kept = bytes.isalnum if digits else bytes.isalpha
    table = bytes(
        code if code > 127 or is_kept(bytes([code])) else 32 for code in range(256)
    )
    translated = np.frombuffer(text.values.tobytes().translate(table), np.uint8)
    return RaggedArray(translated, text.offsets).as_strings()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIER_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def hash_strings(strings: RaggedArray) -> np.ndarray:
    """A 64-bit hash of each row of bytes. Short ones are hashed together, eight bytes a step."""
    starts = strings.offsets[:-1]
    sizes = strings.sizes()
    padded = np.concatenate([strings.values, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    first_bytes = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

    hashes = sizes.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    unfinished = np.flatnonzero(sizes <= _VECTORIZED_BYTES)
    for done in range(0, _VECTORIZED_BYTES, 8):
        left = sizes[unfinished] - done
        block = (
            eight_bytes_at[starts[unfinished] + done] & first_bytes[np.minimum(left, 8)]
        )
        hashes[unfinished] = mix64(hashes[unfinished] ^ block)
        unfinished = unfinished[left > 8]
    for row in np.flatnonzero(sizes > _VECTORIZED_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(
            padded[starts[row] : starts[row] + sizes[row]]
        )
    return hashes


def hash_words(texts: pa.Array) -> RaggedArray:
    """The hash of every word of each text."""
    words, offsets = split_words(texts)
    return RaggedArray(hash_strings(to_utf8_bytes(words)), offsets)


def hash_ngrams(
    words: RaggedArray, length: int, whole_if_short: bool = False
) -> RaggedArray:
    """The hash of every run of ``length`` words; a row with fewer can count as one run."""
    sizes = words.sizes()
    starts = np.arange(len(words.values))
    ends = np.minimum(starts + length, np.repeat(words.offsets[1:], sizes))
    weights, unweights = compute_rolling_hash_weights(len(starts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.values * weights)])
    is_whole = ends - starts == length
    if whole_if_short:
        is_whole[words.offsets[:-1][sizes > 0]] = True
    return RaggedArray(
        mix64((sums[ends] - sums[:-1]) * unweights), words.offsets
    ).where(is_whole)


def compute_rolling_hash_weights(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each position in a Karp-Rabin hash, and its inverse.

    The hash of a run is the sum of its weighted values, times the inverse at its start.
    """
    bases = GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def build_shingle_sets(texts: pa.Array, length: int) -> RaggedArray:
    """The distinct runs of ``length`` words of each text, with A to Z in lower case.

    A text with fewer words has one shingle, and a text without words has none.
    """
    return hash_ngrams(
        hash_words(pc.ascii_lower(texts)), length, whole_if_short=True
    ).as_sets()
