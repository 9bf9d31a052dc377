"""The quality reports in plain DuckDB SQL. The tests hold the jobs to these."""

from __future__ import annotations

from collections.abc import Iterable

from chartlake.entities import ENTITIES, FieldType
from chartlake.models.sql import (
    RECORD_KEYS,
    as_date,
    as_number,
    as_time,
    current,
    build_model_query,
)

_DATE_PATTERN = "[0-9]{4}-(0[1-9]|10|11|12)-(0[1-9]|1[0-9]|2[0-9]|30|31)"
_TIMESTAMP_PATTERN = _DATE_PATTERN + "T(0[0-9]|1[0-9]|2[0-3])(:[0-5][0-9]){2}Z?"

_KEYS = {
    "patients": "patient_id",
    "organizations": "organization_id",
    "providers": "provider_id",
    "encounters": "encounter_id",
    "conditions": "encounter_id, condition_code",
    "medications": "encounter_id, medication_code, start_at, stop_at, base_cost, dispenses",
}
_REQUIRED_COLUMNS = {
    "patients": [
        "patient_id",
        "birth_date",
        "social_security_number",
        "first_name",
        "last_name",
    ],
    "organizations": ["organization_id", "name"],
    "providers": ["provider_id", "name"],
    "encounters": ["encounter_id"],
    "conditions": ["patient_id", "encounter_id", "start_date", "condition_code"],
    "medications": ["patient_id", "encounter_id", "start_date", "medication_code"],
}
_COLUMN_PATTERNS = {
    "patients": {
        "birth_date_string": _DATE_PATTERN,
        "death_date_string": f"|{_DATE_PATTERN}",
    },
    "encounters": {
        "start_at_string": _TIMESTAMP_PATTERN,
        "stop_at_string": f"|{_TIMESTAMP_PATTERN}",
    },
    "conditions": {
        "start_date_string": _DATE_PATTERN,
        "stop_date_string": f"|{_DATE_PATTERN}",
    },
    "medications": {
        "start_at_string": _TIMESTAMP_PATTERN,
        "stop_at_string": f"|{_TIMESTAMP_PATTERN}",
    },
}


def _union_all(selects: Iterable[str]) -> str:
    return build_model_query("\nUNION ALL ".join(f"({select})" for select in selects))


def _staging_failures() -> Iterable[tuple[str, str, str, str]]:
    """The model, kind and column of each staging check, and SQL for its failures."""
    for entity, key in _KEYS.items():
        model = f"stg_{entity}"
        record = f"SELECT {key.split(',')[0]} AS record_id, ingested_at"
        yield model, "unique_per_batch", "key", f"""
            {record}, NULL::text AS bad_value, count(*) AS row_count FROM {model}
            GROUP BY {key}, ingested_at HAVING count(*) > 1"""
        for column in _REQUIRED_COLUMNS[entity]:
            yield model, "not_null", column, f"""
                {record}, NULL::text, 1 FROM {model} WHERE {column} IS NULL"""
        for column, form in _COLUMN_PATTERNS.get(entity, {}).items():
            yield model, "format", column, f"""
                {record}, {column}, 1 FROM {model}
                WHERE NOT regexp_full_match({column}, '{form}')"""


def _model_failures() -> Iterable[tuple[str, str, str, str]]:
    """The model, kind and column of each model check, and SQL for its failures."""
    ids = {
        "int_patients": "patient_id",
        "int_organizations": "organization_id",
        "int_providers": "provider_id",
        "int_patient_encounters": "encounter_id",
        "int_patient_medications": "patient_medication_id",
        "fact_patient_encounters": "encounter_id",
    }
    required = {
        "int_patient_conditions": ["patient_id", "condition_code"],
        "int_patient_medications": ["patient_id", "medication_code"],
        "fact_patient_encounters": [
            "patient_id",
            "start_at",
            "start_date",
            "ingested_at",
        ],
    }
    for model, column in ids.items():
        rows = (
            model.removeprefix("int_") if model.removeprefix("int_") in _KEYS else model
        )
        yield model, "not_null", column, f"FROM {rows} WHERE {column} IS NULL"
        repeated = f"SELECT 1 FROM {rows} GROUP BY {column} HAVING count({column}) > 1"
        yield model, "unique", column, repeated
    for model, columns in required.items():
        for column in columns:
            yield model, "not_null", column, f"FROM {model} WHERE {column} IS NULL"
    for entity in ("conditions", "medications"):
        model = f"int_patient_{entity}"
        repeated = f"SELECT 1 FROM {model} GROUP BY {_KEYS[entity]} HAVING count(*) > 1"
        yield model, "unique_combination", "key", repeated


def _build_check_query(
    checks: Iterable[tuple[str, str, str, str]], columns: str
) -> str:
    return _union_all(
        f"""SELECT '{model}' AS model, '{kind}' AS kind, '{name}' AS column_name, {columns}
            FROM ({rows})"""
        for model, kind, name, rows in checks
    )


STAGING_CHECK_FAILURES = _build_check_query(_staging_failures(), "*")
STAGING_CHECK_REPORT = _build_check_query(_staging_failures(), "count(*) AS failures")
MODEL_CHECK_REPORT = _build_check_query(_model_failures(), "count(*) AS failures")

BLANK_TEXT_REPORT = _build_check_query(
    (
        (
            f"stg_{entity}",
            "not_blank",
            name,
            f"FROM stg_{entity} WHERE coalesce({name}, '') = ''",
        )
        for entity, names in _REQUIRED_COLUMNS.items()
        for name in names
        if not name.endswith("_date")
    ),
    "count(*) AS failures",
)


def _count_unparsable(kind: FieldType) -> str:
    if kind is FieldType.TEXT:
        return "NULL::bigint"
    typed = {
        FieldType.DATE: as_date,
        FieldType.TIME: as_time,
        FieldType.NUMBER: as_number,
    }[kind]("value")
    return f"count(*) FILTER (value != '' AND {typed} IS NULL)"


RAW_COLUMN_PROFILE = _union_all(
    f"""
    SELECT '{entity.name}' AS entity, '{field.raw}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
           count(DISTINCT value) AS distinct_count, max(length(value))::int AS max_length,
           {_count_unparsable(field.kind)} AS unparsed_count
    FROM (SELECT {field.raw} AS value FROM raw_{entity.name})"""
    for entity in ENTITIES
    for field in entity.fields
)

DUPLICATE_PRESCRIPTIONS = build_model_query("""
    SELECT encounter_id, medication_code, start_at, stop_at, ingested_at, count(*) AS row_count
    FROM stg_medications GROUP BY ALL HAVING count(*) > 1""")

BATCH_CHANGE_SUMMARY = _union_all(f"""
    SELECT '{entity.name}' AS entity, ingested_at,
           (SELECT count(*) FROM delivered_{entity.name} d WHERE d.ingested_at = v.ingested_at)
               AS row_count,
           count(*) FILTER (earlier IS NULL) AS new_count,
           count(*) FILTER (earlier != texts) AS changed_count,
           count(*) FILTER (earlier = texts) AS unchanged_count
    FROM (SELECT ingested_at, to_json([{", ".join(entity.columns)}])::text AS texts,
                 lag(texts) OVER (PARTITION BY {RECORD_KEYS[entity.name]} ORDER BY ingested_at)
                     AS earlier
          FROM ({current(entity.name, f"delivered_{entity.name}", per="ingested_at")})) v
    GROUP BY ingested_at""" for entity in ENTITIES)

ORPHAN_REFERENCE_REPORT = _union_all(
    f"""
    SELECT '{entity}' AS entity, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce({column}, '') = '') AS blank_count,
           count(*) FILTER ({column} != '' AND first_seen IS NULL) AS orphan_count,
           count(DISTINCT {column}) FILTER ({column} != '' AND first_seen IS NULL) AS orphan_ids,
           count(*) FILTER ({column} != '' AND first_seen > ingested_at) AS early_count
    FROM current_{entity}
    LEFT JOIN (SELECT id AS target, min(ingested_at) AS first_seen
               FROM delivered_{column}s GROUP BY id) ON target = {column}"""
    for entity, columns in {
        "encounters": ["patient", "organization", "provider"],
        "providers": ["organization"],
        "conditions": ["patient", "encounter"],
        "medications": ["patient", "encounter"],
    }.items()
    for column in columns
)

STANDARD_CODE_DESCRIPTIONS = _union_all(f"""
    SELECT '{entity}' AS entity, code,
           first(description ORDER BY n DESC, description) FILTER (description != '')
               AS description,
           count(*) FILTER (description != '') AS wording_count, sum(n)::bigint AS record_count
    FROM (SELECT code, description, count(*) AS n FROM current_{entity}
          WHERE code != '' GROUP BY ALL)
    GROUP BY code""" for entity in ("conditions", "medications"))
