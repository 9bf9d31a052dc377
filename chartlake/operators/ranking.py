"""Ranks, percentiles and samples that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import skew_join
from chartlake.operators.sequences import with_preceding_aggregates

# Values are bucketed on a log scale, with a relative bucket width of about 1 / _SLICE_RESOLUTION.
# This gives roughly 1,200 buckets per power of ten, regardless of the row count.
_SLICE_RESOLUTION = 512


def get_top_rows(rows: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``, windowing over only those rows."""
    top_rows = rows.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def get_top_rows_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its
    local top rows before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("position", position).where(F.col("position") <= limit)


def sample_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, independent of input order."""
    hash_order = [F.xxhash64(F.lit(seed), id_col), F.col(id_col)]
    return get_top_rows_per_group(rows, group_cols, hash_order, sample_size).drop(
        "position"
    )


def compute_value_ranks(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct numeric value, with the range of ranks it occupies.

    Ranks are 1-based and run from ``first_rank`` to ``last_rank``, out of ``group_size``.
    """
    counts = rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("_count"))
    sort_key = -F.col(value_col) if descending else F.col(value_col)
    signed_log = F.signum(sort_key) * F.log1p(F.abs(sort_key))
    ranked = with_preceding_aggregates(
        counts,
        group_cols,
        sort_key,
        F.floor(signed_log * _SLICE_RESOLUTION),
        _before=(F.sum, "_count"),
    )
    group_sizes = counts.groupBy(*group_cols).agg(F.sum("_count").alias("group_size"))
    if group_cols:
        ranked = skew_join(ranked, group_sizes, group_cols, nulls_match=True)
    else:
        ranked = ranked.withColumn("group_size", group_sizes.scalar())
    preceding_count = F.coalesce("_before", F.lit(0))
    return ranked.select(
        *group_cols,
        value_col,
        (preceding_count + 1).alias("first_rank"),
        (preceding_count + F.col("_count")).alias("last_rank"),
        "group_size",
    )


def compute_exact_distribution(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the ``count``, ``mean`` and named nearest-rank percentiles of each group's values."""

    def compute_percentile(percent: int) -> Column:
        rank = F.expr(f"(group_size * {percent} + 99) div 100")
        return F.min(F.when(F.col("last_rank") >= rank, F.col(value_col)))

    weight = F.expr("last_rank - first_rank + 1")
    return (
        compute_value_ranks(rows, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("count"),
            (F.sum(weight * F.col(value_col)) / F.sum(weight)).alias("mean"),
            *(
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
