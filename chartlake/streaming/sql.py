"""DuckDB reference queries that tests use to verify the final output of each streaming job."""

from __future__ import annotations

from chartlake.models import sql as models
from chartlake.models.sql import class_label, build_model_query

STREAM_PATIENT_UPSERT = models.INT_PATIENTS
STREAM_ENCOUNTER_ENRICHMENT = models.INT_PATIENT_ENCOUNTERS

STREAM_MONTHLY_VOLUME = build_model_query("""
    SELECT encounter_class, date_trunc('month', start_date)::date AS month_start,
           count(*) AS encounter_count, sum(total_claim_cost) AS total_claim_cost
    FROM encounters WHERE start_at IS NOT NULL GROUP BY ALL""")

STREAM_READMISSION_ALERTS = build_model_query(
    """
    FROM visits v SEMI JOIN visits earlier
      ON v.patient_id = earlier.patient_id AND v.organization_id = earlier.organization_id
     AND v.encounter_class = earlier.encounter_class
     AND earlier.start_at < v.start_at AND earlier.start_at >= v.start_at - INTERVAL 168 HOUR""",
    visits=f"""
        SELECT DISTINCT patient_id, organization_id,
               {class_label("encounter_class")} AS encounter_class, start_at
        FROM stg_encounters
        WHERE patient_id != '' AND organization_id != '' AND encounter_class != ''
          AND start_at IS NOT NULL""",
)

STREAM_NEW_PRESCRIPTIONS = build_model_query("""
    SELECT DISTINCT encounter_id, medication_code, start_at, stop_at, base_cost, dispenses
    FROM stg_medications""")

STREAM_CONDITION_ENCOUNTER_JOIN = build_model_query(f"""
    SELECT DISTINCT encounter_id, condition_code, c.ingested_at AS condition_ingested_at,
           e.ingested_at AS encounter_ingested_at,
           {class_label("encounter_class")} AS encounter_class
    FROM stg_conditions c JOIN stg_encounters e USING (encounter_id)
    WHERE encounter_id != ''
      AND c.ingested_at BETWEEN e.ingested_at - INTERVAL 744 HOUR
                            AND e.ingested_at + INTERVAL 744 HOUR""")
