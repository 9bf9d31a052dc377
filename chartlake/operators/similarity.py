"""Fuzzy text matching by edit distance, without an all-pairs comparison."""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import grid_join, skew_join
from chartlake.operators.partitioning import repartition_across_cores
from chartlake.workspace import materialize

MAX_DISTANCE = 2

_SEGMENTS = 5


def find_similar_text_pairs(
    rows: DataFrame, block_col: str, text_col: str
) -> DataFrame:
    """Find all pairs of texts within two edits of each other in each block, including self-pairs.

    Returns the blocking key, ``text_a``, ``text_b`` and Levenshtein ``distance``, once per pair.

    Two edits affect at most two of a text's five segments, so the other three appear in any match,
    at most slightly shifted. Texts are joined on a hash of those three, and distances are computed
    only for the resulting candidates. The cost therefore scales with the number of similar texts
    rather than quadratically with the block size.
    """
    texts = repartition_across_cores(
        rows.select(block_col, text_col).distinct(), text_col, block_col
    )
    alignments = _enumerate_alignments()
    unshifted = [a for a in alignments if a["growth"] == a["shift"] == 0]
    shorter = _compute_signatures(
        texts, block_col, text_col, unshifted
    ).withColumnRenamed(text_col, "text_a")
    longer = _compute_signatures(
        texts, block_col, text_col, alignments
    ).withColumnRenamed(text_col, "text_b")
    # Force a merge join: Spark's size estimate ignores the signature fan-out and would broadcast.
    return (
        shorter.hint("merge")
        .join(longer, ["signature", block_col])
        .where("length(text_a) < length(text_b) OR text_a < text_b")
        .select(block_col, "text_a", "text_b")
        .withColumn("distance", F.levenshtein("text_a", "text_b", MAX_DISTANCE))
        .where("distance >= 0")
        .distinct()
        .union(texts.select(block_col, text_col, text_col, F.lit(0)))
    )


def expand_to_id_pairs(text_pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Expand ``find_similar_text_pairs`` output to pairs of matching ``records`` (id, block, text).

    Returns each pair once, with ``id_a`` less than ``id_b``, plus its block and ``distance``.
    Thousands of records may share a placeholder text, so pair generation is spread over all tasks.
    """
    block_col = records.columns[1]
    records = materialize(records)
    left_matches = skew_join(
        records.toDF("id_a", block_col, "text_a"), text_pairs, [block_col, "text_a"]
    )
    id_pairs = grid_join(
        materialize(left_matches),
        records.toDF("id_b", block_col, "text_b"),
        [block_col, "text_b"],
    )
    return id_pairs.where("distance > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        block_col,
        "distance",
    )


def _enumerate_alignments() -> list[dict[str, int]]:
    """List the segment alignments for two edits that do not shorten a text overall.

    ``first`` and ``second`` are the edited segments. The segments between them are offset by
    ``shift``, and those after them by ``growth``.
    """
    return [
        {"first": first, "second": second, "growth": growth, "shift": shift}
        for first, second in combinations(range(_SEGMENTS), 2)
        for growth in range(MAX_DISTANCE + 1)
        for shift in ([0] if second == first + 1 else range(growth - 1, 2))
    ]


def _compute_signatures(
    texts: DataFrame, block_col: str, text_col: str, alignments: list[dict[str, int]]
) -> DataFrame:
    """Hash the unedited segments of each text under each alignment."""
    alignment_array = F.from_json(
        F.lit(json.dumps(alignments)),
        "array<struct<first int, second int, growth int, shift int>>",
    )

    def get_offset(segment: str) -> str:
        return f"int(original_length * ({segment}) div {_SEGMENTS})"

    prefix = f"left(`{text_col}`, {get_offset('first')})"
    middle_length = f"{get_offset('second')} - {get_offset('first + 1')}"
    middle = (
        f"substr(`{text_col}`, {get_offset('first + 1')} + shift + 1, {middle_length})"
    )
    suffix = f"substr(`{text_col}`, {get_offset('second + 1')} + growth + 1)"
    signature = (
        f"xxhash64(original_length, first, second, {prefix}, {middle}, {suffix})"
    )
    return (
        texts.select("*", F.inline(alignment_array))
        .withColumn("original_length", F.length(text_col) - F.col("growth"))
        .select(block_col, text_col, F.expr(signature).alias("signature"))
    )
