"""Data quality check suites for the warehouse models."""

from __future__ import annotations

from chartlake.entities import (
    BATCH_COLUMN,
    CONDITIONS,
    ENCOUNTERS,
    ENTITIES,
    MEDICATIONS,
    ORGANIZATIONS,
    PATIENTS,
    PROVIDERS,
    Entity,
    FieldType,
)
from chartlake.quality.checks import (
    Check,
    Suite,
    has_format,
    not_blank,
    not_null,
    unique,
    unique_combination,
)

# Date and timestamp formats expected from sites. The staging parsers also accept other formats.
DATE_FORMAT = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
TIME_FORMAT = f"{DATE_FORMAT}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?"

_REQUIRED_COLUMNS = {
    PATIENTS: (
        "patient_id",
        "birth_date",
        "social_security_number",
        "first_name",
        "last_name",
    ),
    ORGANIZATIONS: ("organization_id", "name"),
    PROVIDERS: ("provider_id", "name"),
    ENCOUNTERS: ("encounter_id",),
    CONDITIONS: ("patient_id", "encounter_id", "condition_code", "start_date"),
    MEDICATIONS: ("patient_id", "encounter_id", "medication_code", "start_date"),
}
# End dates and timestamps, which are empty while the interval is still open.
_OPEN_ENDED = ("stop", "death")


def staging_checks(entity: Entity) -> list[Check]:
    """Build checks for per-batch key uniqueness, required columns and date/timestamp formats."""
    checks: list[Check] = [
        unique_combination(*entity.key, BATCH_COLUMN, kind="unique_per_batch")
    ]
    checks += map(not_null, _REQUIRED_COLUMNS[entity])
    for field in entity.fields:
        optional = field.name in _OPEN_ENDED
        if field.kind is FieldType.DATE:
            checks.append(
                has_format(f"{field.name}_date_string", DATE_FORMAT, optional)
            )
        elif field.kind is FieldType.TIME:
            checks.append(has_format(f"{field.name}_at_string", TIME_FORMAT, optional))
    return checks


def intermediate_checks(entity: Entity) -> list[Check]:
    """Build key checks, plus patient ID and code null checks for conditions and medications."""
    checks: list[Check] = []
    if len(entity.merge_key) == 1:
        checks += [unique(*entity.merge_key), not_null(*entity.merge_key)]
    if code_column := {
        CONDITIONS: "condition_code",
        MEDICATIONS: "medication_code",
    }.get(entity):
        checks += [
            unique_combination(*entity.key),
            not_null("patient_id"),
            not_null(code_column),
        ]
    return checks


STAGING_SUITE: Suite = {
    entity.staging_model: staging_checks(entity) for entity in ENTITIES
}

MODEL_SUITE: Suite = {
    **{entity.intermediate_model: intermediate_checks(entity) for entity in ENTITIES},
    "fact_patient_encounters": [
        unique("encounter_id"),
        *map(
            not_null,
            ("encounter_id", "patient_id", "start_at", "start_date", BATCH_COLUMN),
        ),
    ],
}

# All checks that run after a refresh.
WAREHOUSE_SUITE: Suite = {**STAGING_SUITE, **MODEL_SUITE}

# Stricter checks for required string columns that also treat empty strings as missing.
BLANK_TEXT_SUITE: Suite = {
    entity.staging_model: [
        not_blank(field.name)
        for field in entity.fields
        if field.kind is FieldType.TEXT and field.name in _REQUIRED_COLUMNS[entity]
    ]
    for entity in ENTITIES
}
