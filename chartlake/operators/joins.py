"""Equi-joins that stay parallel when the join key is skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.partitioning import repartition_across_cores, get_task_count

BROADCAST_BYTES = 32 << 20

_SALTED_KEYS = 16
_MAX_SALTS = 4096
_SAMPLE_ONE_IN = 64
_ROWS_PER_SALT = 256
_ROWS_PER_BLOCK = 64


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join that splits hot keys across tasks.

    Spark broadcasts ``other`` if its measured size allows. Otherwise, adaptive query execution
    (AQE) splits skewed shuffle partitions, but only if no other operator relies on either shuffle:
    a hot key stays in one task when an input is already grouped by the key, or when the next step
    groups by it. Adding the key's hash to the join condition gives the join a partitioning that no
    adjacent operator shares, so the split is always possible.
    """
    key_hash = F.hash(*on)
    key_aliases = {column: f"_other_{column}" for column in on}
    left = rows.withColumn("_route", key_hash)
    right = other.withColumn("_other_route", key_hash).withColumnsRenamed(key_aliases)
    eq_op = "<=>" if nulls_match else "="
    conditions = [
        "_route = _other_route",
        *(f"`{a}` {eq_op} `{b}`" for a, b in key_aliases.items()),
    ]
    joined = left.join(right, F.expr(" AND ".join(conditions)), how)
    return joined.drop("_route", "_other_route", *key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    sample_source: DataFrame | None = None,
    *,
    grouped: bool = False,
) -> DataFrame:
    """Run ``skew_join`` against a lookup table with one row per key, salting the hot keys.

    A table within the broadcast threshold is joined without salting. Otherwise, rows with the most
    frequent keys are salted across all tasks by the ``spread_by`` columns, and only the lookup rows
    for those keys are replicated. This detects skew by row count, whereas AQE uses size in bytes
    and can miss a hot key whose similar rows compress well.

    Hot keys are estimated in a subquery on ``sample_source`` (default: ``rows``), which should be
    cheap to scan. The estimate affects only load balancing, never the result.

    Set ``grouped`` if the table is already grouped by the key. Its replicas are then deduplicated,
    which needs no shuffle and tells Spark they are unique, so it can eliminate a left join whose
    lookup columns are never read.
    """
    if within_broadcast_threshold(table):
        return skew_join(rows, table, on, how)

    source = rows if sample_source is None else sample_source
    hot_keys = (
        source.where(F.xxhash64(*spread_by) % _SAMPLE_ONE_IN == 0)
        .groupBy(F.hash(*on).alias("key"))
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(_SALTED_KEYS)
    )
    is_hot = F.array_contains(hot_keys.agg(F.collect_list("key")).scalar(), F.hash(*on))
    salt_count = F.when(
        is_hot, min(4 * get_task_count(rows.sparkSession), _MAX_SALTS)
    ).otherwise(1)
    salted = rows.withColumn(
        "_salt", F.coalesce(F.pmod(F.hash(*spread_by), salt_count), F.lit(0))
    )
    replicated = table.withColumn("_salts", salt_count).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    if grouped:
        replicated = replicated.dropDuplicates([*on, "_salt"])
    return skew_join(salted, replicated, [*on, "_salt"], how).drop("_salt", "_salts")


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Measure an already materialized DataFrame and add a broadcast hint if it is small enough."""
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= max_bytes else rows


def compute_salt_count(row_count: Column) -> Column:
    """Return the number of salts ``salted_join`` needs for a key with ``row_count`` left rows."""
    return F.ceil(row_count / _ROWS_PER_SALT)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_count_col: str
) -> DataFrame:
    """Perform an inner many-to-many join, salting the keys to distribute the output evenly.

    AQE sees only the size of a join's input, but a few thousand rows on each side can produce
    millions. Both sides must have the key's salt count in ``salt_count_col``. Each left row is
    assigned one salt, and each right row is replicated for every salt.
    """
    salted = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), F.col(salt_count_col))
    )
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))
    )
    return salted.join(replicated.drop(salt_count_col), [*on, "_salt"]).drop("_salt")


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner many-to-many join on keys that may be heavily skewed on both sides.

    Each side's rows for a key are hashed into buckets, and every pair of buckets forms a grid cell.
    The cells are repartitioned across all tasks, regardless of the input size in bytes.
    """
    max_buckets = 4 * math.isqrt(get_task_count(left.sparkSession)) + 4
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    left_buckets, right_buckets = (
        F.least(
            F.ceil(F.count_if(F.col("_is_left") == is_left) / _ROWS_PER_BLOCK),
            F.lit(max_buckets),
        )
        for is_left in (True, False)
    )
    grid_sizes = tagged_keys.groupBy(*on).agg(
        left_buckets.alias("_down"), right_buckets.alias("_across")
    )

    def assign_cells(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_size = skew_join(rows, grid_sizes.where("_down * _across > 0"), on)
        salted = with_grid_size.withColumn(
            salt_col, F.pmod(F.xxhash64(*rows.columns), F.col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return repartition_across_cores(replicated, *on, "_down", "_across")

    sides = assign_cells(left, "_down", "_across"), assign_cells(
        right, "_across", "_down"
    )
    return DataFrame.join(*sides, [*on, "_down", "_across"]).drop("_down", "_across")


def within_broadcast_threshold(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
