"""Erase patients, on request or at the end of retention, by rewriting storage without their data.

Superseded files and incomplete writes retain copies of old rows, so data is not deleted in place.
The new storage is self-contained; the erasure takes effect when the owner decommissions the old one.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.entities import (
    BATCH_COLUMN,
    ENCOUNTERS,
    ENTITIES,
    ENTITY_NAMES,
    EVENT_ENTITIES,
    PATIENTS,
    Entity,
)
from chartlake.functions.text import non_blank
from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.operators.sieves import BloomFilter
from chartlake.plans.warehouse import Warehouse
from chartlake.sources.folders import HadoopFolder
from chartlake.sources.raw import RawTables
from chartlake.workspace import Store, working_tables

logger = logging.getLogger(__name__)

AUDIT_TABLE = "erasure_audit"

_REQUEST_FILE = "_request.json"


@dataclass(frozen=True)
class ErasureResult:
    """The rebuilt warehouse and its stored audit of row counts per entity and batch."""

    warehouse: Warehouse
    audit: DataFrame


def erase_patients(raw: RawTables, ids: DataFrame, successor: str) -> ErasureResult:
    """Write ``raw`` and ``warehouse`` under ``successor``, excluding each ``patient_id`` in ``ids``.

    All versions of those patients and their events are excluded, as are events with a blank or
    unknown patient that share an encounter with them. Blank ids are ignored. Retained rows keep
    all their source columns. Tables of undeclared entities are not copied, because their rows
    cannot be attributed to a patient. ``raw`` itself is not modified.

    The audit contains ``erased_count`` and ``kept_count`` (read back from the output), but no
    patient identifiers. Repeating the call resumes an interrupted run. Raises ``FileExistsError``
    if the destination contains anything other than the output of this request.
    """
    spark = raw.spark
    cleaned = RawTables(spark, f"{successor}/raw")
    warehouse = Warehouse(cleaned, f"{successor}/warehouse")
    delivered = {entity.name for entity in raw.delivered_entities()}
    if undeclared := sorted(delivered - set(ENTITY_NAMES)):
        logger.warning("not carried over to %s: %s", successor, ", ".join(undeclared))

    with working_tables(spark) as store:
        patients = store(
            ids.select("patient_id").where(non_blank("patient_id")).distinct()
        )
        _reserve_destination(
            HadoopFolder(spark, successor), HadoopFolder(spark, raw.root), patients
        )
        targets = _ErasureTargets.find(raw, patients, store)

        def copy_retained_rows(entity: Entity) -> None:
            retained = targets.marked(raw.read_with_sources(entity), entity).where(
                "NOT _erased"
            )
            cleaned.append(entity, cleaned.not_yet_in(entity, retained.drop("_erased")))

        cleaned.create()
        map_concurrently(
            spark, copy_retained_rows, [e for e in ENTITIES if e.name in delivered]
        )
        warehouse.refresh(full=True)
        counts = (
            _counts(raw, cleaned, targets, entity)
            for entity in (PATIENTS, *EVENT_ENTITIES)
        )
        audit = warehouse.table(AUDIT_TABLE).replace(reduce(DataFrame.union, counts))
    return ErasureResult(warehouse, audit)


@dataclass(frozen=True)
class _ErasureTargets:
    """The patient ids to erase and the (patient, encounter) keys of related orphan events."""

    patients: DataFrame
    strays: DataFrame

    @classmethod
    def find(cls, raw: RawTables, patients: DataFrame, store: Store) -> _ErasureTargets:
        """Find orphan events in the patients' encounters, reading only the key columns."""
        patients = broadcast_if_small(patients.toDF("patient"))
        event_keys = (
            raw.read(entity).select(*_get_foreign_key_columns(entity))
            for entity in EVENT_ENTITIES
        )
        events = reduce(DataFrame.union, event_keys).toDF("patient", "encounter")
        events = events.where(non_blank("encounter"))
        patient_events = skew_join(events, patients, ["patient"], "left_semi")
        encounters = store(patient_events.select("encounter").distinct())
        candidates = BloomFilter.of(encounters, ["encounter"]).caught(events)
        related_events = skew_join(
            candidates, encounters, ["encounter"], "left_semi"
        ).distinct()
        known_patients = (
            raw.read(PATIENTS).where(non_blank("id")).selectExpr("id AS patient")
        )
        known_patients = (
            BloomFilter.of(related_events, ["patient"])
            .caught(known_patients)
            .distinct()
        )
        orphan_events = store(
            skew_join(related_events, known_patients, ["patient"], "left_anti")
        )
        return cls(patients, broadcast_if_small(orphan_events))

    def marked(self, rows: DataFrame, entity: Entity) -> DataFrame:
        """Add an ``_erased`` column that flags which of an entity's raw rows to erase."""
        if entity is PATIENTS:
            key_tables = [self.patients.toDF("id")]
        elif entity in EVENT_ENTITIES:
            key_tables = [
                self.patients,
                self.strays.toDF(*_get_foreign_key_columns(entity)),
            ]
        else:
            key_tables = []
        rows = rows.withColumn("_erased", F.lit(False))
        for keys in key_tables:
            flagged_keys = keys.withColumn("_listed", F.lit(True))
            rows = skew_join(rows, flagged_keys, keys.columns, "left", nulls_match=True)
            rows = rows.withColumn("_erased", F.coalesce("_listed", "_erased")).drop(
                "_listed"
            )
        return rows


def _get_foreign_key_columns(entity: Entity) -> tuple[str, str]:
    """Return the raw patient and encounter key columns of an event entity."""
    return "patient", "id" if entity is ENCOUNTERS else "encounter"


def _reserve_destination(
    successor: HadoopFolder, origin: HadoopFolder, patients: DataFrame
) -> None:
    """Reserve the folder for this request, since rows written by another would not be erased."""
    checksum = F.bit_xor(F.xxhash64("patient_id")).alias("checksum")
    summary = patients.agg(F.count("*").alias("patients"), checksum).first()
    request = json.dumps({"origin": origin.path, **summary.asDict()})
    if not successor.has(_REQUEST_FILE) and not successor.data_files(""):
        successor.write_text(_REQUEST_FILE, request)
    if (
        not successor.has(_REQUEST_FILE)
        or successor.read_text(_REQUEST_FILE) != request
    ):
        raise FileExistsError(
            f"{successor.path} holds something other than this erasure"
        )


def _counts(
    before: RawTables, after: RawTables, targets: _ErasureTargets, entity: Entity
) -> DataFrame:
    erased = targets.marked(before.read(entity), entity).select(
        BATCH_COLUMN, "_erased", F.lit(False)
    )
    retained = after.read(entity).select(BATCH_COLUMN, F.lit(False), F.lit(True))
    rows = erased.union(retained).toDF(BATCH_COLUMN, "erased", "kept")
    return rows.groupBy(F.lit(entity.name).alias("entity"), BATCH_COLUMN).agg(
        F.count_if("erased").alias("erased_count"),
        F.count_if("kept").alias("kept_count"),
    )
