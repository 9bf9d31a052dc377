"""Intermediate models: deduplicated records, and events enriched with an age band."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import (
    BATCH_COLUMN,
    CONDITIONS,
    ENCOUNTERS,
    EVENT_ENTITIES,
    MEDICATIONS,
    ORGANIZATIONS,
    Entity,
)
from chartlake.functions.age_bands import AGE_BANDS, band_id, band_labels, has_band
from chartlake.functions.text import class_label, description_text, description_type
from chartlake.functions.times import age_in_years, hours_between
from chartlake.models.staging import current, stage, get_staged_column_names
from chartlake.operators.joins import salted_lookup
from chartlake.sources.literals import literal_table

_ALWAYS_STAGED = ("patient_id", "start_at", "start_date", "stop_at", "stop_date")
_EVENT_KEYS = {column for entity in EVENT_ENTITIES for column in entity.key}


def build_age_band_table(spark: SparkSession) -> DataFrame:
    """Build the age band lookup table for dashboards and SQL joins."""
    return literal_table(
        spark,
        (band._asdict() for band in AGE_BANDS),
        "age_group_id int, age_group_name string, min_age double, max_age double,"
        " age_group_description string",
    )


def build_register_model(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record for each patient, organization or provider.

    An organization's utilization is self-reported, so it is dropped after staging.
    """
    latest_df = current(raw_df, entity)
    return latest_df.drop("utilization") if entity is ORGANIZATIONS else latest_df


def build_event_model(
    raw_df: DataFrame,
    patients: DataFrame,
    entity: Entity,
    columns: Sequence[str] = (),
    keep_unbanded: bool = False,
) -> DataFrame:
    """Deduplicate encounters, conditions or medications and add ages, durations and age band.

    Pass ``columns`` to prune unused columns before the shuffle. Otherwise, full rows are shuffled
    by record key only if they may have duplicates.
    """
    required_columns = [
        name
        for name in get_staged_column_names(entity)
        if not columns or name in (*columns, *entity.key, *_ALWAYS_STAGED)
    ]
    events = current(raw_df, entity, required_columns, sieved=not columns)
    all_versions = stage(raw_df, entity, required_columns)
    banded_df = with_age_band(events, patients, keep_unbanded, all_versions)
    return select_model_columns(banded_df, entity, columns)


def select_model_columns(
    banded_df: DataFrame, entity: Entity, columns: Sequence[str] = ()
) -> DataFrame:
    """Project the output of ``with_age_band`` onto the event model's columns."""
    expressions = _model_columns(entity)
    return banded_df.select(*(expressions[name] for name in columns or expressions))


def with_age_band(
    events: DataFrame,
    patients: DataFrame,
    keep_unbanded: bool = False,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Add ``patient_known``, ``birth_date``, ``age_at_start`` and ``age_group_id`` to each event.

    An event has no band if its patient, birth date or start is unknown, or if the age is outside
    all bands. Such events are dropped unless ``keep_unbanded`` is set.

    A placeholder ID for unidentified patients can heavily skew the join, so it is salted by event
    key. Pass ``delivered`` (the events before deduplication) if it is cheaper to scan for hot keys.
    """
    birth_dates = patients.selectExpr(
        "patient_id", "birth_date", "true AS patient_known"
    )
    join_type = "left" if keep_unbanded else "inner"
    event_key = [column for column in events.columns if column in _EVENT_KEYS]
    banded_df = salted_lookup(
        events, birth_dates, ["patient_id"], join_type, event_key, delivered
    )
    for name, expr in _age_band_columns():
        banded_df = banded_df.withColumn(name, expr)
    return (
        banded_df if keep_unbanded else banded_df.where(has_band(F.col("age_at_start")))
    )


def is_unbanded() -> Column:
    """Return a predicate matching the rows without an age band that ``keep_unbanded`` retains."""
    return F.isnull("age_group_id")


def get_age_column_name(entity: Entity, boundary: Literal["start", "stop"]) -> str:
    """Return the name of the column holding the patient's age at the event's start or stop."""
    return f"patient_age_at_{entity.name.removesuffix('s')}_{boundary}_years"


@cache
def _age_band_columns() -> Sequence[tuple[str, Column]]:
    return (
        ("age_at_start", age_in_years("birth_date", "start_date")),
        ("age_group_id", band_id(F.col("age_at_start"))),
    )


@cache
def _model_columns(entity: Entity) -> dict[str, Column]:
    """Map each event model column, in schema order, to its expression over the banded events."""
    entity_columns = {
        ENCOUNTERS: _encounter_columns,
        CONDITIONS: _condition_columns,
        MEDICATIONS: _medication_columns,
    }[entity]()
    columns = (
        entity_columns
        | _passthrough_columns("age_group_id")
        | band_labels(F.col("age_group_id"))
    )
    return {name: expr.alias(name) for name, expr in columns.items()}


def _encounter_columns() -> dict[str, Column]:
    duration_hours = hours_between("start_at", "stop_at")
    return {
        **_passthrough_columns(
            "encounter_id", "start_at", "start_date", "stop_at", "stop_date"
        ),
        **_age_columns(ENCOUNTERS),
        "encounter_duration_hours": duration_hours,
        "encounter_duration_days": duration_hours / 24,
        **_passthrough_columns(
            "patient_id", "organization_id", "provider_id", "payer_id"
        ),
        "encounter_class": class_label("encounter_class"),
        **_passthrough_columns("encounter_code", "encounter_description"),
        **_passthrough_columns(
            "base_encounter_cost", "total_claim_cost", "payer_coverage"
        ),
        **_passthrough_columns("reason_code", "reason_description", BATCH_COLUMN),
    }


def _condition_columns() -> dict[str, Column]:
    description = F.col("condition_description")
    return {
        **_passthrough_columns("patient_id", "encounter_id", "condition_code"),
        "condition_description_type": description_type(description),
        "condition_description": description_text(description),
        **_passthrough_columns("start_date", "stop_date", BATCH_COLUMN),
        **_age_columns(CONDITIONS),
        "condition_duration_hours": F.datediff("stop_date", "start_date") * 24.0,
    }


def _medication_columns() -> dict[str, Column]:
    return {
        **_passthrough_columns(*get_staged_column_names(MEDICATIONS)),
        **_age_columns(MEDICATIONS),
        "medication_duration_hours": hours_between("start_at", "stop_at"),
    }


def _age_columns(entity: Entity) -> dict[str, Column]:
    return {
        get_age_column_name(entity, "start"): F.col("age_at_start"),
        get_age_column_name(entity, "stop"): age_in_years("birth_date", "stop_date"),
    }


def _passthrough_columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}
