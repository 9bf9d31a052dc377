"""Streaming upserts of record versions that may arrive out of order.

The state store holds the latest raw row for each key. Each micro-batch emits the latest version of
the keys it touches, so a late-arriving stale version never overwrites a newer one, and replaying a
micro-batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartlake.entities import Entity
from chartlake.models import intermediate, staging
from chartlake.sources.literals import empty_table
from chartlake.sources.stored import StoredTable
from chartlake.streaming.runner import run_available_now, rebind_to_session
from chartlake.workspace import COMPACT_CODEC, working_tables


def upsert_dimension(stream: DataFrame, entity: Entity, root: str) -> StoredTable:
    """Upsert a raw stream of patients, organizations or providers into the table in ``root``."""
    table = StoredTable(stream.sparkSession, f"{root}/table", entity.merge_key)
    _upsert_stream(
        table, intermediate.build_register_model(stream, entity), table.merge, root
    )
    return table


def upsert_events(
    stream: DataFrame, patients: DataFrame, entity: Entity, root: str
) -> StoredTable:
    """Enrich a raw stream of events and upsert it into the table in ``root``.

    Events whose latest version has no age band are deleted.
    """
    table = StoredTable(stream.sparkSession, f"{root}/table", entity.merge_key)

    def merge_batch(batch_df: DataFrame) -> None:
        with working_tables(table.spark, COMPACT_CODEC) as store:
            events = store(rebind_to_session(table.spark, batch_df))
            enriched = intermediate.with_age_band(events, patients, keep_unbanded=True)
            table.merge(
                intermediate.select_model_columns(enriched, entity),
                remove_if=intermediate.is_unbanded(),
            )

    _upsert_stream(table, staging.current(stream, entity), merge_batch, root)
    return table


def _upsert_stream(
    table: StoredTable,
    updates: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    root: str,
) -> None:
    """Merge each micro-batch of updates, creating an empty table if no data has ever arrived."""
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: merge_batch(batch_df)
    )
    run_available_now(updates.sparkSession, writer, f"{root}/progress")
    if not table.exists():
        merge_batch(empty_table(table.spark, updates.schema.toDDL()))
