"""Similarity sketches of shingle sets, split into bands for locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chartlake.llm.tasks import Batches, iter_chunks
from chartlake.llm.words import GOLDEN_RATIO_64, RaggedArray, mix64, build_shingle_sets

Sketcher = Callable[[RaggedArray, int], np.ndarray]

SKETCH_SCHEMA = "size long, digest binary, buckets array<long>"
PARITY_WORDS = 8

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if their sketches match in all ``rows`` of a band."""

    bands: int
    rows: int

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in no band."""
        return (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, max_miss_rate: float, max_coordinates: int) -> Banding:
    """Return the most selective banding that stays within ``max_miss_rate`` at ``threshold``."""
    for rows in range(max_coordinates, 0, -1):
        for bands in range(1, max_coordinates // rows + 1):
            if Banding(bands, rows).miss_probability(threshold) <= max_miss_rate:
                return Banding(bands, rows)
    min_coordinates = math.ceil(math.log(max_miss_rate) / math.log1p(-threshold))
    raise ValueError(f"that recall takes at least {min_coordinates} coordinates")


def min_hashes(sets: RaggedArray, coordinates: int) -> np.ndarray:
    """Compute classic MinHash signatures of non-empty sets: the minimum under each permutation."""
    elements = (sets.values >> 32).astype(np.uint32)
    seeds = mix64(
        np.arange(1, coordinates + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    sketch = np.empty((coordinates, len(sets)), np.uint32)
    for minima, (factor, shift) in zip(sketch, seeds.view(np.uint32).reshape(-1, 2)):
        np.minimum.reduceat(
            elements * (factor | 1) + shift, sets.offsets[:-1], out=minima
        )
    return sketch.T.astype(np.uint64)


def fast_similarity_sketches(sets: RaggedArray, coordinates: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) of non-empty sets.

    Each pass hashes every element to a bin and a random value, and each bin keeps the minimum value
    from the first pass that fills it. A set is skipped once all its bins are filled, so a large set
    is hashed only once. If a bin is still empty after ``coordinates`` passes, up to ``coordinates``
    more passes each assign all elements to one fixed bin. This fills every coordinate, and the
    fraction of matching coordinates concentrates around the Jaccard similarity, as it does for
    independent MinHashes.
    """
    sketch = np.full((len(sets), coordinates), _EMPTY, np.uint64)
    elements = sets.values
    sizes = sets.sizes()
    active_rows = np.arange(len(sets))
    for pass_index in range(2 * coordinates):
        hashes = mix64(
            elements + np.uint64((pass_index + 1) * GOLDEN_RATIO_64 % (1 << 64))
        )
        if pass_index < coordinates:
            bins = ((hashes >> _VALUE_BITS) * coordinates >> 64 - _VALUE_BITS).view(
                np.int64
            )
        else:
            bins = pass_index - coordinates
        values = hashes & (1 << _VALUE_BITS) - 1 | pass_index << _VALUE_BITS
        np.minimum.at(
            sketch.reshape(-1),
            np.repeat(active_rows * coordinates, sizes) + bins,
            values,
        )
        has_empty_bin = sketch[active_rows].max(axis=1) == _EMPTY
        if not has_empty_bin.any():
            break
        elements = elements[np.repeat(has_empty_bin, sizes)]
        sizes = sizes[has_empty_bin]
        active_rows = active_rows[has_empty_bin]
    return sketch


def sketch_batch(
    batch: pa.RecordBatch, shingle_words: int, sketcher: Sketcher, banding: Banding
) -> pa.RecordBatch:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and LSH ``buckets``.

    Rows with an empty shingle set are dropped.
    """
    sets = build_shingle_sets(batch["text"], shingle_words)
    passthrough = batch.drop_columns("text").filter(sets.sizes() > 0)
    sets = RaggedArray(sets.values, np.unique(sets.offsets))
    sketch_cols = {
        "size": pa.array(sets.sizes()),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "buckets": _to_list_array(
            _hash_bands(sketcher(sets, banding.bands * banding.rows), banding)
        ),
    }
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | sketch_cols
    )


def shingle_texts(df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``id`` with the full shingle set of its ``text`` as 64-bit hashes (``shingles``).

    Each shingle flips one bit of ``parities``, so the Hamming distance between two parity bitmaps
    is a lower bound on the size of the sets' symmetric difference (Sandes et al., 2020).
    """
    n_bits = 64 * PARITY_WORDS

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            sets = build_shingle_sets(chunk["text"], shingle_words)
            hashes = sets.values.view(np.int64)
            flip_counts = np.zeros((len(sets), n_bits), np.uint8)
            np.add.at(
                flip_counts.reshape(-1),
                sets.owners() * n_bits + hashes % n_bits,
                np.uint8(1),
            )
            parities = _to_list_array(np.packbits(flip_counts & 1, axis=1))
            shingles = pa.ListArray.from_arrays(sets.offsets, hashes)
            yield pa.record_batch(
                {"id": chunk["id"], "shingles": shingles, "parities": parities}
            )

    schema = "id long, shingles array<long>, parities array<long>"
    return df.select("id", "text").mapInArrow(shingle_batches, schema)


def _hash_bands(sketch: np.ndarray, banding: Banding) -> np.ndarray:
    """Hash each band's index and coordinates into one bucket key per set and band."""
    hashes = np.arange(banding.bands, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    for row in range(banding.rows):
        hashes = mix64(hashes + sketch[:, row :: banding.rows])
    return hashes


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Reinterpret each matrix row as an Arrow list of 64-bit integers."""
    n_rows, width = (longs := np.ascontiguousarray(matrix).view(np.int64)).shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, longs.ravel())
