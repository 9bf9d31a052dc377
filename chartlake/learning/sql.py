"""The exact columns of the results in plain DuckDB SQL. The tests hold the jobs to these."""

from __future__ import annotations

from chartlake.models.sql import build_model_query

RETURN_OUTCOMES = build_model_query(
    """
    SELECT encounter_id, patient_id,
           EXISTS (FROM int_patient_encounters later
                   WHERE later.patient_id = e.patient_id AND later.start_at > e.start_at
                     AND later.start_at <= e.start_at + INTERVAL 720 HOUR) AS returned
    FROM int_patient_encounters e WHERE start_date BETWEEN '2024-01-01' AND '2024-11-30'"""
)

HELD_OUT_CLAIMS = build_model_query("""
    SELECT encounter_id, total_claim_cost FROM int_patient_encounters
    WHERE total_claim_cost > 0 AND start_date >= '2024-01-01'""")

CARE_UTILIZATION = build_model_query("""
    SELECT patient_id, count(*) AS encounter_count,
           count(*) FILTER (encounter_class IN ('Emergency', 'Inpatient')) AS acute_count,
           coalesce(sum(total_claim_cost) FILTER (total_claim_cost > 0), 0) AS claim_cost,
           (SELECT count(DISTINCT condition_code) FROM conditions
            WHERE patient_id = e.patient_id AND condition_code != '') AS condition_count
    FROM encounters e WHERE patient_id != '' GROUP BY patient_id""")

HELD_OUT_VOLUMES = build_model_query("""
    SELECT organization_id, make_date(2024, m, 1) AS month_start,
           count(*) FILTER (year(start_at) = 2024 AND month(start_at) = m) AS actual_count,
           count(*) FILTER (year(start_at) = 2023 AND month(start_at) = m) AS prior_year_count
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM encounters WHERE organization_id != '')
    GROUP BY organization_id, m HAVING bool_or(year(start_at) BETWEEN 2019 AND 2023)""")
