"""Reference DuckDB SQL for the warehouse jobs. Tests compare each job's output against it."""

from __future__ import annotations

from chartlake.models import sql as models
from chartlake.models.sql import (
    age,
    as_date,
    as_time,
    current,
    build_event_model_sql,
    build_model_query,
)

_CUTOFF = "TIMESTAMP '2024-07-01'"


def _build_incremental_load_ctes(entity: str) -> dict[str, str]:
    """Build CTEs for the first load's output and the second load's input and output."""

    def select_before_cutoff(table: str) -> str:
        return f"(FROM delivered_{table} WHERE ingested_at < {_CUTOFF})"

    return {
        "first_load": build_event_model_sql(
            entity, select_before_cutoff(entity), select_before_cutoff("patients")
        ),
        "newer_rows": f"""
            FROM delivered_{entity} WHERE ingested_at > ALL (SELECT ingested_at FROM first_load)""",
        "second_load": build_event_model_sql(
            entity, "newer_rows", "delivered_patients"
        ),
    }


def _build_upsert_sql(*key_columns: str) -> str:
    join_condition = " AND ".join(
        f"f.{column} IS NOT DISTINCT FROM s.{column}" for column in key_columns
    )
    return f"FROM first_load f ANTI JOIN second_load s ON {join_condition} UNION ALL FROM second_load"


DIM_PATIENTS = models.INT_PATIENTS
DIM_ORGANIZATIONS = models.INT_ORGANIZATIONS
DIM_PROVIDERS = models.INT_PROVIDERS

MERGE_ENCOUNTER_BATCHES = build_model_query(
    _build_upsert_sql("encounter_id"), **_build_incremental_load_ctes("encounters")
)
MERGE_CONDITION_BATCHES = build_model_query(
    _build_upsert_sql("encounter_id", "condition_code"),
    **_build_incremental_load_ctes("conditions"),
)
MERGE_MEDICATION_BATCHES = build_model_query(
    _build_upsert_sql("patient_medication_id"),
    **_build_incremental_load_ctes("medications"),
)

MERGE_ENCOUNTERS_REMOVING_STALE = build_model_query(
    """
    FROM first_load ANTI JOIN newer_rows ON encounter_id IS NOT DISTINCT FROM id
    UNION ALL FROM second_load""",
    **_build_incremental_load_ctes("encounters"),
)

REPAIR_MERGED_ENCOUNTERS = build_model_query(
    """
    SELECT coalesce(s.encounter_id, r.encounter_id) AS encounter_id,
           CASE WHEN s.ingested_at IS NULL THEN 'insert'
                WHEN r.ingested_at IS NULL THEN 'delete' ELSE 'update' END AS action,
           s.ingested_at AS stored_ingested_at,
           s.patient_age_at_encounter_start_years AS stored_age_years,
           r.ingested_at AS rebuilt_ingested_at,
           r.patient_age_at_encounter_start_years AS rebuilt_age_years
    FROM merged s FULL JOIN int_patient_encounters r
      ON s.encounter_id IS NOT DISTINCT FROM r.encounter_id
    WHERE stored_ingested_at IS DISTINCT FROM rebuilt_ingested_at
       OR stored_age_years IS DISTINCT FROM rebuilt_age_years""",
    **_build_incremental_load_ctes("encounters"),
    merged=f"FROM ({_build_upsert_sql('encounter_id')})",
)

_IS_LATE = "date_trunc('month', ingested_at) = DATE '2024-03-01'"

LATE_BATCH_BACKFILL = build_model_query(
    """
    SELECT e.encounter_id,
           CASE WHEN s.ingested_at IS NULL THEN 'inserted'
                WHEN s.ingested_at < l.ingested_at THEN 'updated' ELSE 'ignored' END AS action,
           e.ingested_at, e.start_at, e.total_claim_cost
    FROM late l
    LEFT JOIN on_time s ON s.id IS NOT DISTINCT FROM l.id
    JOIN encounters e ON e.encounter_id IS NOT DISTINCT FROM l.id""",
    late=current("encounters", f"(FROM delivered_encounters WHERE {_IS_LATE})"),
    on_time=current("encounters", f"(FROM delivered_encounters WHERE NOT {_IS_LATE})"),
)

DROPPED_EVENT_QUARANTINE = build_model_query(
    f"""
    SELECT entity, encounter_id, code, patient AS patient_id, start AS start_text, e.ingested_at,
           CASE WHEN p.patient_id IS NULL THEN 'unknown_patient'
                WHEN birth_date IS NULL THEN 'no_birth_date'
                WHEN started IS NULL THEN 'no_start'
                WHEN {age("birth_date", "started")} > 120
                  OR {age("birth_date", "started")} <= -999 THEN 'age_out_of_range' END AS reason
    FROM all_events e LEFT JOIN patients p ON e.patient = p.patient_id
    WHERE reason IS NOT NULL""",
    all_events=f"""FROM (
        SELECT 'encounters' AS entity, id AS encounter_id, code, patient, start, ingested_at,
               {as_time("start")} AS started
        FROM current_encounters
        UNION ALL
        SELECT 'conditions', encounter, code, patient, start, ingested_at, {as_date("start")}
        FROM current_conditions
        UNION ALL
        SELECT 'medications', encounter, code, patient, start, ingested_at, {as_time("start")}
        FROM current_medications)""",
)

_REGISTERS = ("patients", "organizations", "providers")
_EVENTS = ("encounters", "conditions", "medications")
_MODEL_ROWS = {
    "staging": {f"stg_{name}": f"stg_{name}" for name in _REGISTERS + _EVENTS},
    "seed": {"age_group": "age_group"},
    "intermediate": {f"int_{name}": name for name in _REGISTERS}
    | {f"int_patient_{name}": f"int_patient_{name}" for name in _EVENTS},
    "mart": {f"dim_{name}": name for name in _REGISTERS}
    | {
        "dim_conditions": """(
            SELECT DISTINCT condition_code, condition_description, condition_description_type
            FROM int_patient_conditions)""",
        "dim_medications": """(
            SELECT DISTINCT medication_code, medication_description
            FROM int_patient_medications)""",
        "fact_patient_encounters": "int_patient_encounters",
        "fact_encounter_readmissions": """(
            SELECT DISTINCT encounter_class, start_date FROM int_patient_encounters)""",
        "fact_encounters_by_month": """(
            SELECT DISTINCT encounter_class, date_trunc('month', start_date)
            FROM int_patient_encounters)""",
        "fact_patient_conditions": """
            int_patient_conditions JOIN int_patient_encounters USING (encounter_id)""",
        "fact_patient_medications": "int_patient_medications",
        "fact_medications_by_age_group": """(
            SELECT DISTINCT medication_code, medication_description, age_group_id, start_date
            FROM int_patient_medications)""",
    },
}

BUILD_WAREHOUSE = build_model_query(
    " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{layer}' AS layer, count(*) AS row_count FROM {relation}"
        for layer, layer_models in _MODEL_ROWS.items()
        for model, relation in layer_models.items()
    )
)

RESEARCH_EVENTS_WITHOUT_TOKENS = build_model_query(
    """SELECT entity, if(peers >= 5, gender, NULL) AS gender, if(peers >= 5, state, NULL) AS state,
              if(peers >= 5, decade, NULL)::int AS birth_decade, code,
              year(start_date)::int AS start_year
       FROM all_events JOIN released USING (patient_id)""",
    released="""
        SELECT patient_id, gender, state, year(birth_date) // 10 * 10 AS decade,
               count(*) OVER (PARTITION BY gender, state, year(birth_date) // 10) AS peers
        FROM patients WHERE patient_id != '' AND birth_date IS NOT NULL""",
    all_events=" UNION ALL ".join(
        f"SELECT '{event_type}s' AS entity, patient_id, {event_type}_code AS code, start_date"
        f" FROM int_patient_{event_type}s"
        for event_type in ("encounter", "condition", "medication")
    ),
)

ERASE_PATIENT_RECORDS = build_model_query(
    """SELECT entity, ingested_at, count(*) FILTER (erased) AS erased_count,
              count(*) FILTER (erased IS NOT TRUE) AS kept_count
       FROM judged GROUP BY ALL""",
    expired="SELECT patient_id FROM patients WHERE patient_id != '' AND death_date < '2023-01-01'",
    event_rows=" UNION ALL ".join(
        f"SELECT '{entity}' AS entity, ingested_at, patient, {encounter_column} AS encounter"
        f" FROM delivered_{entity}"
        for entity, encounter_column in (
            ("encounters", "id"),
            ("conditions", "encounter"),
            ("medications", "encounter"),
        )
    ),
    theirs="SELECT encounter FROM event_rows WHERE encounter != '' AND patient IN (FROM expired)",
    known="SELECT id FROM delivered_patients WHERE id != ''",
    judged="""
        SELECT entity, ingested_at,
               patient IN (FROM expired)
               OR encounter IN (FROM theirs) AND coalesce(patient, '') NOT IN (FROM known) AS erased
        FROM event_rows
        UNION ALL SELECT 'patients', ingested_at, id IN (FROM expired) FROM delivered_patients""",
)
