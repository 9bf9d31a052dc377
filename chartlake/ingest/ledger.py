"""Ledger of converted batches, tracking the feed, batch timestamp and conversion timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN
from chartlake.findings import FindingsStore
from chartlake.functions.parsing import parse_batch_timestamp
from chartlake.functions.times import format_batch_timestamp
from chartlake.operators.joins import skew_join
from chartlake.sources.deliveries import LEDGER_SCHEMA
from chartlake.sources.literals import empty_table
from chartlake.sources.stored import StoredTable

INVALID_ENTRIES = "invalid ledger entries"


def is_valid_entry() -> Column:
    """Check whether an entry's batch and conversion timestamps are both valid."""
    return (
        parse_batch_timestamp(F.col(BATCH_COLUMN)).isNotNull()
        & parse_batch_timestamp(F.col("transformed_at")).isNotNull()
    )


def with_batch_state(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``state`` of each row's batch (``feed``, ``ingested_at``) from valid ledger entries.

    The state is ``processed`` if the batch is recorded, ``new`` if it is later than all of its
    feed's entries, and otherwise ``passed_over`` (it arrived after a newer batch was converted).
    """
    processed_batches = (
        entries.where(is_valid_entry())
        .select(
            "feed",
            parse_batch_timestamp(F.col(BATCH_COLUMN)).alias(BATCH_COLUMN),
            F.lit(True).alias("_entered"),
        )
        .distinct()
    )
    high_water_marks = processed_batches.groupBy("feed").agg(
        F.max(BATCH_COLUMN).alias("_newest")
    )
    state = (
        F.when(F.col("_entered"), "processed")
        .when(F.col(BATCH_COLUMN) < F.col("_newest"), "passed_over")
        .otherwise("new")
    )
    joined = skew_join(batches, processed_batches, ["feed", BATCH_COLUMN], "left")
    joined = skew_join(joined, high_water_marks, ["feed"], "left")
    return joined.select(*batches.columns, state.alias("state"))


def upsert_entries(
    entries: DataFrame, batches: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert ``batches`` into the valid entries, with ``run_time`` as their conversion timestamp.

    Returns one row per feed and batch, with an ``action`` of ``inserted``, ``updated`` or ``kept``.
    """
    updates = batches.select(
        "feed", format_batch_timestamp(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    combined_entries = entries.where(is_valid_entry()).unionByName(
        updates.withColumn("restamped_at", format_batch_timestamp(F.lit(run_time))),
        allowMissingColumns=True,
    )
    latest_entries = combined_entries.groupBy("feed", BATCH_COLUMN).agg(
        F.max("transformed_at").alias("entered_at"),
        F.max("restamped_at").alias("restamped_at"),
    )
    action = (
        F.when(F.isnull("restamped_at"), "kept")
        .when(F.isnull("entered_at"), "inserted")
        .otherwise("updated")
    )
    transformed_at = F.coalesce("restamped_at", "entered_at")
    return latest_entries.select(
        "feed",
        BATCH_COLUMN,
        transformed_at.alias("transformed_at"),
        action.alias("action"),
    )


class Ledger:
    """A persisted batch ledger with atomic writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.findings = FindingsStore(spark, f"{path}/findings")
        self._table = StoredTable(spark, path)

    def entries(self) -> DataFrame:
        """Return all entries, valid or not, or an empty DataFrame if the ledger does not exist."""
        if not self._table.exists():
            return empty_table(self._table.spark, LEDGER_SCHEMA)
        return self._table.read().select("feed", BATCH_COLUMN, "transformed_at")

    def restore(self, entries: DataFrame) -> None:
        """Overwrite the ledger with externally stored entries."""
        self._table.replace(entries)

    def record(self, batches: DataFrame, run_time: datetime) -> DataFrame:
        """Upsert ``batches`` using ``upsert_entries`` and return the persisted ledger.

        Invalid entries are dropped and reported to the ledger's ``findings``.
        """
        entries = self.entries()
        self.findings.report(INVALID_ENTRIES, entries.where(~is_valid_entry()))
        return self._table.replace(upsert_entries(entries, batches, run_time))
