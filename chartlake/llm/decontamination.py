"""Detect benchmark contamination with greedy string tiling, even when passages are reordered.

Candidate document-item pairs are found by joining on seeds (n-grams of ``min_match`` words), and
each pair is then tiled. Words are lowercased alphanumeric sequences, so matching is insensitive to
punctuation, whitespace and case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import join_results, semi_join
from chartlake.llm.tasks import Batches, iter_chunks, text_job
from chartlake.llm.tiling import find_greedy_tiles
from chartlake.llm.words import RaggedArray, hash_ngrams, normalise_text, hash_words
from chartlake.operators.joins import skew_join
from chartlake.workspace import materialize_to_parquet

_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
_ITEMS_PER_ROW = 256
_COMMON_SEED_ITEMS = 16
# The Bloom filter has between 2^10 and 2^22 64-bit words, so it never exceeds 32 MB.
_BLOOM_INDEX_BITS = range(10, 23)
_BLOOM_PROBE_SHIFTS = (0, 6, 12)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    min_words: int = 25,
) -> DataFrame:
    """Annotate each document with the ``benchmark`` items (``item_id``, ``text``) it leaks.

    An item is leaked if tiles of at least ``min_match`` words cover at least ``min_coverage`` of
    its words, or at least ``min_words`` words, which catches partial leaks of long items.

    ``leaks`` lists these items with their ``coverage`` and ``tiles``, sorted by ``item_id``;
    ``contaminated`` is true if there are any. Text on either side that is null, empty or shorter
    than ``min_match`` words never matches. Benchmark rows are deduplicated. The result depends
    only on a document's text, so null and duplicate ids have no effect.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(
        F.md5("text").alias("key"), F.make_valid_utf8("text").alias("text")
    )
    distinct_items = benchmark.select(
        "item_id", F.make_valid_utf8("text").alias("text")
    ).distinct()
    with text_job(docs.sparkSession) as store:
        items = store(
            distinct_items.withColumn("item", F.monotonically_increasing_id())
        )
        item_seeds = store(_extract_item_seeds(items, min_match))
        seeds = store(
            _select_join_seeds(item_seeds, min_match, min_coverage, min_words)
        )
        hits = skew_join(
            _extract_document_seeds(texts, seeds, min_match), seeds, ["seed"]
        )
        # A seed covers at most min_match words, so prune pairs with too few hits to qualify.
        hit_counts = hits.groupBy("key", "item", "needed").agg(
            F.sum("places").alias("places")
        )
        pairs = store(
            hit_counts.where(f"places * {min_match} >= needed").select("key", "item")
        )
        candidates = semi_join(texts, store(pairs.select("key").distinct())).distinct()
        tiled = _compute_tile_coverage(
            skew_join(_group_items_by_text(pairs, items), candidates, ["key"]),
            min_match,
        )
        matches = skew_join(tiled, items.select("item", "item_id"), ["item"])
        leak = F.struct("item_id", "coverage", "tiles")
        covered_words = F.aggregate(
            "tiles", F.lit(0), lambda total, tile: total + tile["length"]
        )
        leaks = materialize_to_parquet(
            matches.where(
                (F.col("coverage") >= min_coverage) | (covered_words >= min_words)
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
        )
    return join_results(docs, leaks, F.md5("text")).withColumns(
        {
            "leaks": F.coalesce("leaks", F.array()),
            "contaminated": F.col("leaks").isNotNull(),
        }
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    return hash_words(normalise_text(texts))


def _extract_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return each ``seed`` per ``item``, with its ``start`` offset and the item's word count."""

    def extract_seeds(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk["text"])
            seeds = hash_ngrams(words, min_match)
            row_indices = seeds.owners()
            yield pa.record_batch(
                {
                    "item": chunk["item"].take(row_indices),
                    "words": words.sizes()[row_indices],
                    "seed": seeds.values.view(np.int64),
                    "start": np.arange(len(row_indices)) - seeds.offsets[row_indices],
                }
            )

    return items.mapInArrow(
        extract_seeds, "item long, words long, seed long, start long"
    )


def _select_join_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float, min_words: int
) -> DataFrame:
    """Select join seeds with their count per item (``places``) and word threshold (``needed``).

    A phrase shared by many items, such as a question template, would pair all of them with every
    document containing it. These common seeds are excluded from the join and assumed to match,
    unless they would meet the threshold on their own.
    """
    seed_flags = seeds.groupBy("seed").agg(
        (F.count("*") > _COMMON_SEED_ITEMS).alias("is_common")
    )
    flagged = skew_join(seeds, seed_flags, ["seed"])
    positions = F.explode(F.sequence("start", F.col("start") + min_match - 1))
    common_coverage = (
        flagged.where("is_common")
        .select("item", positions)
        .distinct()
        .groupBy("item")
        .count()
    )
    required_words = F.least(F.floor(F.col("words") * min_coverage), F.lit(min_words))
    assumed_words = F.when(F.col("count") < required_words, F.col("count")).otherwise(0)
    return (
        flagged.join(common_coverage, "item", "left")
        .where(~F.col("is_common") | (assumed_words == 0))
        .groupBy("seed", "item", (required_words - assumed_words).alias("needed"))
        .agg(F.count("*").alias("places"))
    )


def _extract_document_seeds(
    texts: DataFrame, join_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each text's distinct seeds that pass a Bloom filter built from ``join_seeds``."""
    index_bits = (4 * join_seeds.count()).bit_length()
    index_shift = 64 - min(max(index_bits, _BLOOM_INDEX_BITS[0]), _BLOOM_INDEX_BITS[-1])
    probes = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _BLOOM_PROBE_SHIFTS
    )
    nonzero_words = (
        join_seeds.groupBy(F.shiftrightunsigned("seed", index_shift).alias("index"))
        .agg(F.bit_or(F.expr(probes)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << 64 - index_shift, np.int64)
    bitset[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom = texts.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))

    def extract_seeds(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            seeds = hash_ngrams(_tokenize(chunk["text"]), min_match)
            for shift in _BLOOM_PROBE_SHIFTS:
                bits = bloom.value[(seeds.values >> index_shift).view(np.int64)]
                seeds = seeds.where(bits >> (seeds.values >> shift & 63) & 1)
            seeds = seeds.as_sets()
            keys = chunk["key"].take(seeds.owners())
            yield pa.record_batch({"key": keys, "seed": seeds.values.view(np.int64)})

    return texts.mapInArrow(extract_seeds, "key string, seed long")


def _group_items_by_text(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Group each text's candidate items into rows of at most ``_ITEMS_PER_ROW`` items."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    numbered = skew_join(pairs, items, ["item"]).withColumn(
        "row", F.floor(row_number / _ITEMS_PER_ROW)
    )
    item_list = F.collect_list(F.struct("item", "text")).alias("items")
    return numbered.groupBy("key", "row").agg(item_list).drop("row")


def _compute_tile_coverage(candidates: DataFrame, min_match: int) -> DataFrame:
    """Compute ``tiles`` and ``coverage`` for each candidate item against its row's text."""
    tile_type = pa.struct(
        dict.fromkeys(["item_start", "doc_start", "length"], pa.int32())
    )
    schema = pa.schema(
        {
            "key": "string",
            "item": "int64",
            "coverage": "float64",
            "tiles": pa.list_(tile_type),
        }
    )

    def compute_tiles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            items = chunk["items"].flatten()
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["items"].value_lengths()
            )
            texts, patterns = list(_tokenize(chunk["text"])), _tokenize(
                items.field("text")
            )
            tiles = [
                find_greedy_tiles(pattern, texts[i], min_match)
                for pattern, i in zip(patterns, row_indices)
            ]
            covered_words = np.array(
                [sum(length for *_, length in item_tiles) for item_tiles in tiles]
            )
            keys = chunk["key"].take(row_indices)
            columns = [
                keys,
                items.field("item"),
                covered_words / patterns.sizes(),
                tiles,
            ]
            yield pa.record_batch(columns, schema=schema)

    return candidates.mapInArrow(
        compute_tiles, f"key string, item long, coverage double, tiles {_TILES_TYPE}"
    )
