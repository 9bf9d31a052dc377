"""Exact frequent itemset and co-occurrence counts over baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import (
    broadcast_if_small,
    salted_join,
    compute_salt_count,
    skew_join,
)
from chartlake.operators.ranking import get_top_rows
from chartlake.workspace import materialize

_MASK_BITS = 63


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> list[DataFrame]:
    """Return the itemsets of size 1 to ``max_size`` that occur in at least ``min_count`` baskets.

    ``basket_items`` must contain distinct ``basket`` and ``item`` pairs. The result for size n has
    the items in ascending order as ``item_1`` to ``item_n``, and their ``basket_count``.

    As in Apriori, candidates are generated only from two frequent itemsets that differ in their
    last item, which avoids enumerating every combination in a basket. The largest baskets are
    excluded from candidate generation: fewer than ``min_count`` of them cannot make an itemset
    frequent, so every frequent itemset also occurs in the remaining baskets. Each item has a
    bitmask of the excluded baskets that contain it, and the number of bits shared by an itemset's
    items is added to its count.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    largest = get_top_rows(
        basket_sizes, [F.desc("size"), F.asc("basket")], min(min_count - 1, _MASK_BITS)
    )
    flagged = basket_items.join(F.broadcast(largest.drop("size")), "basket", "left")
    frequent_items = materialize(
        flagged.groupBy(F.col("item").alias("item_1"))
        .agg(
            F.count("*").alias("basket_count"),
            F.expr("coalesce(bit_or(shiftleft(1L, position - 1)), 0)").alias("mask"),
        )
        .where(F.col("basket_count") >= min_count)
    )

    remaining = flagged.where("position IS NULL").selectExpr("basket", "item AS item_1")
    salt_counts = basket_sizes.select(
        "basket", compute_salt_count(F.col("size")).alias("salts")
    )
    masks = broadcast_if_small(frequent_items.select("item_1", "mask"))
    occurrences = skew_join(
        skew_join(remaining, masks, ["item_1"]), salt_counts, ["basket"]
    )

    itemsets_by_size = [frequent_items.drop("mask")]
    for size in range(2, max_size + 1):
        item_cols = [f"item_{n}" for n in range(1, size + 1)]
        candidates = _extend_itemsets(materialize(occurrences), item_cols)
        frequent = (
            candidates.groupBy(*item_cols, "mask")
            .agg((F.count("*") + F.bit_count("mask")).alias("basket_count"))
            .where(F.col("basket_count") >= min_count)
            .drop("mask")
        )
        if size < max_size:
            frequent = materialize(frequent)
            frequent_keys = broadcast_if_small(frequent.select(*item_cols))
            occurrences = skew_join(candidates, frequent_keys, item_cols, "left_semi")
        itemsets_by_size.append(frequent)
    return itemsets_by_size


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Self-join each basket's frequent itemsets on all but the last item to generate candidates."""
    *prefix_cols, last_col, new_col = item_cols
    extensions = occurrences.withColumnsRenamed(
        {last_col: new_col, "mask": "partner_mask"}
    )
    return (
        salted_join(occurrences, extensions, ["basket", *prefix_cols], "salts")
        .where(f"{last_col} < {new_col}")
        .selectExpr("basket", *item_cols, "mask & partner_mask AS mask", "salts")
    )


def count_cooccurrences(
    left: DataFrame, right: DataFrame, basket_col: str
) -> DataFrame:
    """Return the ``basket_count`` of each left and right item pair. Inputs must be distinct."""
    skewed = (
        left.groupBy(basket_col)
        .agg(compute_salt_count(F.count("*")).alias("salts"))
        .where("salts > 1")
    )
    skewed = broadcast_if_small(materialize(skewed))
    sides = (
        skew_join(side, skewed, [basket_col], "left").fillna({"salts": 1})
        for side in (left, right)
    )
    item_cols = [
        column for column in (*left.columns, *right.columns) if column != basket_col
    ]
    pairs = salted_join(*sides, [basket_col], "salts")
    return pairs.groupBy(*item_cols).agg(F.count("*").alias("basket_count"))
