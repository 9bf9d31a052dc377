"""Deduplication, reconciliation and diffing of record versions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from chartlake.operators.joins import skew_join, within_broadcast_threshold
from chartlake.operators.sieves import KEY_HASH, BloomFilter, hash_key


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Other columns break ties, left to right.

    Null is a valid key and sorts lowest. Partial aggregation leaves one row per key in each task
    before the shuffle, regardless of how many duplicates a record has.
    """
    other_cols = [column for column in rows.columns if column not in (*key, *order_by)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*rows.columns)


def sieved_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` to wide, file-backed rows, shuffling only possible duplicates."""
    if rows.isStreaming or within_broadcast_threshold(rows):
        return latest_per_key(rows, key, order_by)
    bloom_filter = BloomFilter.of_repeats(rows, key)
    return latest_per_key(bloom_filter.caught(rows), key, order_by).union(
        bloom_filter.passed(rows)
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``. Nulls compare equal."""
    if not (rows.isStreaming or within_broadcast_threshold(rows)):
        rows = BloomFilter.of_repeats(rows, key).caught(rows)
    return (
        rows.groupBy(*key).agg(F.count("*").alias("row_count")).where("row_count > 1")
    )


def reconcile(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each incoming key's stored row, if any, as ``before`` and latest row as ``after``.

    Both are structs of the non-key columns, compared as in ``latest_per_key``. When ``incoming`` is
    large, only rows that may have another version are shuffled.
    """
    other_cols = [
        column for column in incoming.columns if column not in (*key, *order_by)
    ]
    version = F.struct(*order_by, *other_cols)

    def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
        combined = new.withColumn("_stored", F.lit(False)).unionByName(
            old.withColumn("_stored", F.lit(True))
        )
        reconciled = combined.groupBy(*key).agg(
            F.max(F.when(F.col("_stored"), version)).alias("before"),
            F.max(version).alias("after"),
            F.bool_and("_stored").alias("_untouched"),
        )
        return reconciled.where("NOT _untouched").drop("_untouched")

    incoming_keys = incoming.select(*key)
    if within_broadcast_threshold(incoming):
        matched = skew_join(
            stored, incoming_keys.distinct(), key, "left_semi", nulls_match=True
        )
        return compare_versions(matched, incoming)
    bloom_filter = BloomFilter.of_repeats(incoming_keys.union(stored.select(*key)), key)
    inserts = bloom_filter.passed(incoming).select(*key, F.lit(None), version)
    return compare_versions(
        bloom_filter.caught(stored), bloom_filter.caught(incoming)
    ).union(inserts)


def diff_tables(stored: DataFrame, rebuilt: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two tables with unique keys. Nulls compare equal.

    Each result has both rows as the structs ``stored`` and ``rebuilt``, and the ``action`` that
    turns the first into the second: ``insert``, ``update`` or ``delete``.

    Large tables without nested columns are scanned twice: rows are first compared by 64-bit hashes,
    and only those whose hashes differ are joined.
    """
    is_flat = all(isinstance(field.dataType, AtomicType) for field in stored.schema)
    if (
        is_flat
        and stored.dtypes == rebuilt.dtypes
        and not within_broadcast_threshold(stored)
    ):
        bloom_filter = _build_changed_keys_filter(stored, rebuilt, key)
        stored, rebuilt = bloom_filter.caught(stored), bloom_filter.caught(rebuilt)
    join_condition = " AND ".join(
        f"stored.`{column}` <=> rebuilt.`{column}`" for column in key
    )
    action = (
        F.when(F.isnull("stored"), "insert")
        .when(F.isnull("rebuilt"), "delete")
        .otherwise("update")
    )
    return (
        stored.selectExpr("struct(*) AS stored")
        .join(
            rebuilt.selectExpr("struct(*) AS rebuilt"), F.expr(join_condition), "full"
        )
        .where("NOT stored <=> rebuilt")
        .select(
            *(
                F.coalesce(f"stored.{column}", f"rebuilt.{column}").alias(column)
                for column in key
            ),
            action.alias("action"),
            "stored",
            "rebuilt",
        )
    )


def _build_changed_keys_filter(
    stored: DataFrame, rebuilt: DataFrame, key: Sequence[str]
) -> BloomFilter:
    # xxhash64 skips nulls, so include a null indicator for each column.
    digest = F.xxhash64(*stored.columns, *map(F.isnull, stored.columns)).alias("digest")
    old, new = (
        rows.select(hash_key(key), digest, F.lit(sign).alias("side"))
        for rows, sign in ((stored, -1), (rebuilt, 1))
    )
    net_counts = (
        old.union(new).groupBy(KEY_HASH, "digest").agg(F.sum("side").alias("balance"))
    )
    return BloomFilter(net_counts.where("balance != 0"), key)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming deduplication has no partial aggregation, so all duplicates of a row would be shuffled
    to one task. To reduce that skew, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # An explicit schema also keeps the state schema stable. Inferred nullability would differ in an
    # incremental run with no rows for this stream, and Spark would then refuse to resume.
    return rows.mapInArrow(
        deduplicate_batches, rows.schema.toNullable()
    ).dropDuplicates()
