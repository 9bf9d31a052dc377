"""Helpers for selecting documents and joining results back while shuffling minimal text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.workspace import Store, materialize_to_parquet

_NUM_FOLDS = 5
_OVERSAMPLING_MARGIN = 64


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(False)
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per key, and all rows with a null key.

    Only the key column and the rows with duplicate keys are shuffled.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = materialize_to_parquet(counts.where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    max_row = F.max_by(F.struct("*"), F.struct(order_by, F.to_json(F.struct("*"))))
    deduplicated = (
        semi_join(df, duplicate_keys)
        .groupBy(key)
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return anti_join(df, duplicate_keys).unionByName(deduplicated)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match the materialized ``keys`` table on all of its columns."""
    return skew_join(df, broadcast_if_small(keys), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``, the complement of ``semi_join``."""
    return skew_join(df, broadcast_if_small(keys), keys.columns, "left_anti")


def join_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join the materialized ``results`` table, whose first column is its unique join key.

    The document-side ``key`` defaults to ``doc_id``. Unmatched documents get nulls.
    """
    result_key, *result_cols = results.columns
    key = F.col("doc_id") if key is None else key
    doc_cols = [
        F.col(quote_identifier(name)) for name in docs.drop(*result_cols).columns
    ]
    keyed = docs.select(key.alias(result_key), F.struct(*doc_cols).alias("document"))
    joined = skew_join(keyed, broadcast_if_small(results), [result_key], "left")
    return joined.select("document.*", *result_cols)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that dots and other special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def sample_per_label(df: DataFrame, size: int, store: Store) -> DataFrame:
    """Sample up to ``size`` distinct ``text`` values per ``label``, with their hash as ``draw``.

    The sample depends only on the texts, not on ids, order or partitioning. Hashes are uniform, so
    each label's count gives a cutoff for its lowest hashes, and only rows below it are ranked.
    """
    hashed = df.select("label", F.xxhash64("text").alias("draw"), "text")
    hashes = store(hashed.select("label", "draw").distinct())
    with_counts = skew_join(
        hashes, broadcast_if_small(store(hashes.groupBy("label").count())), ["label"]
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = with_counts.where(
        expected_rank <= 2 * size + _OVERSAMPLING_MARGIN
    ).withColumn("rank", rank)
    sampled_keys = store(ranked.where(F.col("rank") <= size).select("label", "draw"))
    return store(semi_join(hashed, sampled_keys).distinct())
