"""Repair, backfill and quarantine rows that incremental loads leave stale or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, ENTITIES, REFERENCE_ENTITIES, Entity
from chartlake.models import intermediate, staging
from chartlake.operators.versions import diff_tables, reconcile
from chartlake.plans.warehouse import Warehouse
from chartlake.sources.stored import StoredTable
from chartlake.workspace import COMPACT_CODEC, materialize, working_tables


def repair_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Reconcile all stored models with a full rebuild; return each entity's ``repair_table`` diff."""
    repairs = {entity.name: repair_table(warehouse, entity) for entity in ENTITIES}
    for entity in REFERENCE_ENTITIES:
        warehouse.load_dimension(entity, full=True)
    warehouse.store_marts()
    return repairs


def repair_table(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Reconcile an incremental intermediate table with a full rebuild, merging only the diff.

    This backfills late batches and the events of late-arriving patients, recomputes ages after a
    birth date correction, and deletes rows whose latest version has no age band. Returns each
    changed key with its ``action`` and the ``stored`` and ``rebuilt`` rows as structs.
    """
    table = warehouse.table(entity.intermediate_model)
    rebuilt = warehouse.build(entity, warehouse.raw.read(entity))
    with working_tables(warehouse.spark, COMPACT_CODEC) as store:
        diff = materialize(diff_tables(table.read(), store(rebuilt), table.key))
    columns = (
        column if column in table.key else f"rebuilt.{column}"
        for column in rebuilt.columns
    )
    if not diff.isEmpty():
        table.merge(diff.select(*columns), remove_if=F.isnull(BATCH_COLUMN))
    return diff


def upsert_late_rows(table: StoredTable, late_rows: DataFrame) -> DataFrame:
    """Upsert rows from any batch into a table of latest raw rows, never replacing a newer version.

    Returns the resulting row for each key in ``late_rows``, with an ``action`` of ``inserted``,
    ``updated`` or ``ignored``.
    """
    reconciled = materialize(
        reconcile(table.read(), late_rows, table.key, [BATCH_COLUMN])
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != F.col("after"), "updated")
        .otherwise("ignored")
    )
    rows = reconciled.select(*table.key, "after.*", action.alias("action"))
    table.merge(rows.where("action != 'ignored'").select(*late_rows.columns))
    return rows


def get_unbanded_events(
    raw: DataFrame, patients: DataFrame, entity: Entity
) -> DataFrame:
    """Return the latest raw events that the model drops for having no age band, with a ``reason``.

    Rows keep the full raw schema, so they can be reloaded once the cause is fixed.
    """
    required_columns = [
        "patient_id",
        "start_date",
        *(name for name in entity.key if name not in raw.columns),
    ]
    events = staging.stage(
        staging.get_latest_raw_records(raw, entity),
        entity,
        required_columns,
        keep=raw.columns,
    )
    reason = (
        F.when(F.isnull("patient_known"), "unknown_patient")
        .when(F.isnull("birth_date"), "no_birth_date")
        .when(F.isnull("start_date"), "no_start")
        .otherwise("age_out_of_range")
    )
    all_versions = staging.stage(raw, entity)
    return (
        intermediate.with_age_band(
            events, patients, keep_unbanded=True, delivered=all_versions
        )
        .where(intermediate.is_unbanded())
        .select(*raw.columns, reason.alias("reason"))
    )
