"""Queries that replay historical data through each streaming job in micro-batches, from empty state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from chartlake.entities import CONDITIONS, ENCOUNTERS, MEDICATIONS, PATIENTS, Entity
from chartlake.ingest.landing import restore_landing_folder
from chartlake.models.records import Records
from chartlake.sources.deliveries import read_landing_files
from chartlake.sources.raw import RawTables
from chartlake.streaming import alerts, feeds, jobs, landing, replay, upserts, volumes
from chartlake.streaming.runner import append_to_table
from chartlake.workspace import (
    COMPACT_CODEC,
    new_scratch_folder,
    materialize_to_parquet,
)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into raw tables and return file and row counts by entity and batch."""
    files = read_landing_files(spark, data_dir)
    root = new_scratch_folder(spark, "landed_files")
    restore_landing_folder(files, f"{root}/landing")
    files_per_increment = math.ceil(files.count() / replay.INCREMENTS)
    raw = RawTables(spark, f"{root}/raw")
    report = landing.convert_arriving_files(
        f"{root}/landing", raw, root, files_per_increment=files_per_increment
    )
    return landing.summarize_conversions(report)


def stream_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patient dimension, ignoring stale versions that arrive late."""
    stream, root = _replay(spark, data_dir, PATIENTS)
    return upserts.upsert_dimension(stream, PATIENTS, root).read()


def stream_encounter_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming encounters with age and age band, and upsert the encounter table."""
    stream, root = _replay(spark, data_dir, ENCOUNTERS)
    births = materialize_to_parquet(Records.at(spark, data_dir).births(), COMPACT_CODEC)
    return upserts.upsert_events(stream, births, ENCOUNTERS, root).read()


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly encounter counts and costs as corrections arrive."""
    return volumes.maintain_monthly_volume(*_replay(spark, data_dir, ENCOUNTERS))


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per return visit to the same organization and class within seven days."""
    return alerts.raise_readmission_alerts(*_replay(spark, data_dir, ENCOUNTERS))


def stream_new_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prescription stream, emitting each prescription exactly once."""
    stream, root = _replay(spark, data_dir, MEDICATIONS)
    return append_to_table(feeds.deduplicate_prescriptions(stream), root)


def stream_condition_encounter_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the diagnosis and encounter streams, regardless of which side arrives first.

    Both are replayed in batch order, one period at a time, and the job runs after each period.
    """
    history = RawTables(spark, data_dir)
    root = new_scratch_folder(spark, "matched_diagnoses")
    source_tables = RawTables(spark, f"{root}/inbox")
    entities = (CONDITIONS, ENCOUNTERS)
    for period_dfs in zip(
        *(replay.split_into_periods(history.read(entity)) for entity in entities)
    ):
        for entity, df in zip(entities, period_dfs):
            df.write.parquet(source_tables.path(entity), mode="append")
        matches = jobs.matched_diagnoses(source_tables, root)
    return matches


def _replay(
    spark: SparkSession, data_dir: str, entity: Entity
) -> tuple[DataFrame, str]:
    """Return a raw table as an unordered stream, plus a new root directory for the consuming job."""
    root = new_scratch_folder(spark, f"streamed_{entity.name}")
    history = RawTables(spark, data_dir).read(entity)
    return replay.replay_unordered(history, entity, f"{root}/inbox"), root
