"""Incremental streaming jobs over the raw tables.

Each job takes the raw tables and its own root directory, processes the files added since its last
run, and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartlake.entities import CONDITIONS, ENCOUNTERS, MEDICATIONS, PATIENTS, Entity
from chartlake.models.records import Records
from chartlake.sources.raw import RawTables
from chartlake.streaming import alerts, feeds, upserts, volumes
from chartlake.streaming.runner import append_to_table, read_raw_stream
from chartlake.workspace import COMPACT_CODEC, materialize_to_parquet


def patients(raw: RawTables, root: str) -> DataFrame:
    """Upsert new patient versions and return the current patient dimension."""
    return upserts.upsert_dimension(_read_stream(raw, PATIENTS), PATIENTS, root).read()


def encounters(raw: RawTables, root: str) -> DataFrame:
    """Upsert encounters, with ages based on the patient data available when each last changed."""
    births = materialize_to_parquet(Records(raw).births(), COMPACT_CODEC)
    return upserts.upsert_events(
        _read_stream(raw, ENCOUNTERS), births, ENCOUNTERS, root
    ).read()


def monthly_volume(raw: RawTables, root: str) -> DataFrame:
    """Update encounter counts and costs by class and month."""
    return volumes.maintain_monthly_volume(_read_stream(raw, ENCOUNTERS), root)


def readmission_alerts(raw: RawTables, root: str) -> DataFrame:
    """Emit alerts for visits that occur within seven days of a previous visit."""
    return alerts.raise_readmission_alerts(_read_stream(raw, ENCOUNTERS), root)


def new_prescriptions(raw: RawTables, root: str) -> DataFrame:
    """Deduplicate prescriptions and append the new ones to the output table."""
    return append_to_table(
        feeds.deduplicate_prescriptions(_read_stream(raw, MEDICATIONS)), root
    )


def matched_diagnoses(raw: RawTables, root: str) -> DataFrame:
    """Join diagnoses to their encounters within an ingestion time window."""
    return feeds.match_diagnoses(
        _read_stream(raw, CONDITIONS), _read_stream(raw, ENCOUNTERS), root
    )


JOBS = {
    job.__name__: job
    for job in (
        patients,
        encounters,
        monthly_volume,
        readmission_alerts,
        new_prescriptions,
        matched_diagnoses,
    )
}


def _read_stream(raw: RawTables, entity: Entity) -> DataFrame:
    return read_raw_stream(raw.spark, raw.path(entity), entity)
