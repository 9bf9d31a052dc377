"""The reports in plain DuckDB SQL, by brute force. The tests hold the jobs to these."""

from __future__ import annotations

from chartlake.models.sql import (
    FACT_ENCOUNTERS_BY_MONTH,
    age,
    current,
    build_model_query,
    seconds_between,
)

_REPORTING_DATE = "DATE '2024-12-31'"
_SAME_SERIES = """p.patient_id = e.patient_id AND p.organization_id = e.organization_id
    AND p.encounter_class = e.encounter_class AND p.start_at < e.start_at"""
_INPATIENT_STAYS = (
    "FROM encounters WHERE encounter_class = 'Inpatient' AND stop_at >= start_at"
)
_DIAGNOSES = """
    SELECT patient_id, condition_code, min(start_date) AS onset FROM conditions
    WHERE patient_id != '' AND condition_code != '' GROUP BY ALL"""
_LIVING_PATIENTS = f"""
    FROM patients WHERE patient_id != '' AND birth_date <= {_REPORTING_DATE}
                    AND (death_date IS NULL OR death_date > {_REPORTING_DATE})"""
_ACTIVE_CONDITIONS = f"""
    SELECT DISTINCT patient_id, condition_code FROM conditions
    WHERE condition_code != '' AND start_date <= {_REPORTING_DATE}
      AND (stop_date IS NULL OR stop_date > {_REPORTING_DATE})"""
_MEDICATION_DAYS = """
    SELECT patient_id, medication_code, start_date + n::int AS day,
           count(*) FILTER (n = 0) AS begun
    FROM (SELECT *, unnest(range(greatest(stop_date - start_date, 0) + 1)) AS n FROM medications
          WHERE patient_id != '' AND medication_code != '' AND start_at IS NOT NULL)
    GROUP BY ALL"""

ENCOUNTER_DATE_RANGE = build_model_query("""
    SELECT min(start_date) AS min_start_date, max(start_date) AS max_start_date,
           count(*) AS encounter_count
    FROM int_patient_encounters""")

ORGANIZATION_CITIES = build_model_query("SELECT DISTINCT city FROM organizations")

FIRST_PATIENTS_PREVIEW = build_model_query("""
    SELECT patient_id, ingested_at, first_name, last_name, birth_date FROM stg_patients
    ORDER BY ALL NULLS FIRST LIMIT 8""")

RAW_PATIENT_COUNT = build_model_query("""
    SELECT count(*) AS row_count, count(lat) AS located_count FROM stg_patients""")

LATEST_MONTHS_PREVIEW = f"""
    FROM ({FACT_ENCOUNTERS_BY_MONTH})
    ORDER BY encounter_month_timestamp DESC, encounter_class NULLS FIRST LIMIT 100"""

ENCOUNTER_MEDICATION_LOOKUP = build_model_query("""
    FROM delivered_medications
    WHERE encounter = (SELECT encounter FROM raw_medications WHERE encounter != ''
                       GROUP BY encounter ORDER BY count(*) DESC, encounter LIMIT 1)""")

EARLIEST_PAST_ENCOUNTER = build_model_query(
    f"""
    SELECT e.encounter_id, e.patient_id, e.organization_id, e.encounter_class, e.encounter_code,
           e.encounter_description, e.start_at, e.stop_at, p.encounter_id AS past_encounter_id,
           p.start_at AS past_start_at, p.stop_at AS past_stop_at,
           {seconds_between("p.start_at", "e.start_at")} / 86400 AS days_between_encounters
    FROM int_patient_encounters e LEFT JOIN int_patient_encounters p ON {_SAME_SERIES}
    QUALIFY row_number() OVER (
        PARTITION BY e.encounter_id ORDER BY p.start_at, p.encounter_id NULLS FIRST) = 1"""
)

PREVIOUS_ENCOUNTER_GAPS = build_model_query(f"""
    SELECT *, {seconds_between("previous_start_at", "start_at")} / 86400 AS days_since_previous,
           coalesce(days_since_previous <= 7, false) AS is_readmission
    FROM (SELECT e.encounter_id, e.patient_id, e.organization_id, e.encounter_class, e.start_at,
                 max(p.start_at) AS previous_start_at
          FROM int_patient_encounters e LEFT JOIN int_patient_encounters p ON {_SAME_SERIES}
          GROUP BY ALL)""")

READMISSIONS_BY_CLASS = build_model_query("""
    SELECT encounter_class,
           count(*) FILTER (days_between_encounters <= 7) AS readmission_encounter_count,
           count(*) AS encounter_count
    FROM fact_patient_encounters GROUP BY ALL""")

EARLY_RETURN_ENCOUNTERS = build_model_query(
    """
    SELECT encounter_id, patient_id, organization_id, encounter_class, start_at, stop_at,
           total_claim_cost, days_between_encounters
    FROM fact_patient_encounters
    WHERE encounter_class NOT IN ('Ambulatory', 'Outpatient') AND days_between_encounters < 8"""
)

INPATIENT_READMISSION_RATES = build_model_query(
    """
    SELECT organization_id, year(stop_at)::int AS discharge_year, count(*) AS stay_count,
           count(*) FILTER (readmitted) AS readmitted_count,
           readmitted_count / stay_count AS readmission_rate
    FROM (SELECT *, EXISTS (FROM stays later
                            WHERE later.patient_id = s.patient_id AND later.start_at > s.stop_at
                              AND later.start_at <= s.stop_at + INTERVAL 720 HOUR) AS readmitted
          FROM stays s WHERE patient_id != '')
    GROUP BY 1, 2""",
    stays=_INPATIENT_STAYS,
)

DAILY_INPATIENT_CENSUS = build_model_query(
    """
    SELECT organization_id, start_date + n::int AS census_date, count(*) AS stay_count,
           count(*) FILTER (n = 0) AS admissions,
           count(*) FILTER (n = stop_date - start_date) AS discharges
    FROM (SELECT *, unnest(range(stop_date - start_date + 1)) AS n FROM stays) GROUP BY ALL""",
    stays=_INPATIENT_STAYS,
)

LENGTH_OF_STAY_PERCENTILES = build_model_query(
    """
    SELECT encounter_class, age_group_id, len(hours) AS encounter_count,
           list_avg(hours) AS mean_hours, hours[ceil(len(hours) / 2)::int] AS median_hours,
           hours[ceil(9 * len(hours) / 10)::int] AS p90_hours
    FROM (SELECT encounter_class, age_group_id, list_sort(list(encounter_duration_hours)) AS hours
          FROM int_patient_encounters WHERE encounter_duration_hours >= 0 GROUP BY ALL)"""
)

MONTHLY_VOLUME_BY_FACILITY_SPECIALTY = build_model_query("""
    SELECT e.organization_id, o.name AS organization_name, speciality, encounter_class,
           date_trunc('month', start_date)::date AS month_start, count(*) AS encounter_count,
           count(DISTINCT patient_id) AS patient_count, sum(total_claim_cost) AS total_claim_cost
    FROM int_patient_encounters e
    LEFT JOIN providers p ON p.provider_id = e.provider_id
    LEFT JOIN organizations o ON o.organization_id = e.organization_id
    GROUP BY ALL""")

REGIONAL_VOLUME_ROLLUP = build_model_query(
    " UNION ALL ".join(
        f"""
        SELECT '{level}' AS area_level, {state} AS state, {county} AS county,
               year(start_date)::int AS encounter_year, count(*) AS encounter_count,
               count(DISTINCT patient_id) AS patient_count,
               sum(total_claim_cost) AS total_claim_cost
        FROM int_patient_encounters JOIN patients USING (patient_id) GROUP BY ALL"""
        for level, state, county in (
            ("county", "state", "county"),
            ("state", "state", "NULL"),
            ("country", "NULL", "NULL"),
        )
    )
)

MONTHLY_VOLUME_TRENDS = build_model_query(
    """
    SELECT *, (encounter_count - prior_year_count) / nullif(prior_year_count, 0) AS year_over_year
    FROM (SELECT *, avg(encounter_count) OVER (site ROWS 2 PRECEDING) AS moving_average,
                 lag(encounter_count, 12) OVER site AS prior_year_count
          FROM series WINDOW site AS (PARTITION BY organization_id ORDER BY month_start))""",
    starts="""
        SELECT organization_id, date_trunc('month', start_date)::date AS month_start, start_at
        FROM encounters WHERE organization_id != '' AND start_at IS NOT NULL""",
    series="""
        SELECT organization_id, month_start, count(start_at) AS encounter_count
        FROM (SELECT organization_id, unnest(generate_series(
                  min(month_start), max(month_start), INTERVAL 1 MONTH))::date AS month_start
              FROM starts GROUP BY organization_id)
        LEFT JOIN starts USING (organization_id, month_start) GROUP BY ALL""",
)

PAYER_COVERAGE_BY_YEAR = build_model_query(
    " UNION ALL ".join(
        f"""
        SELECT '{entity}' AS entity, payer_id, year(start_at)::int AS claim_year,
               count(*) AS claim_count, sum({cost}) AS total_cost,
               sum(payer_coverage) AS covered_cost,
               sum(payer_coverage)::double / nullif(sum({cost}), 0)::double AS covered_share,
               count(*) FILTER (payer_coverage = 0) AS uncovered_count
        FROM {entity}
        WHERE start_at IS NOT NULL AND {cost} IS NOT NULL AND payer_coverage IS NOT NULL
        GROUP BY ALL"""
        for entity, cost in (
            ("encounters", "total_claim_cost"),
            ("medications", "total_cost"),
        )
    )
)

COST_CONCENTRATION = build_model_query(
    """
    SELECT *, (sum(total_cost) OVER (ORDER BY cost_percentile))::double
              / nullif(sum(total_cost) OVER (), 0)::double AS cumulative_share
    FROM (SELECT cost_percentile, count(*) AS patient_count, sum(amount) AS total_cost,
                 min(amount) AS min_cost
          FROM ranked GROUP BY ALL)""",
    ranked="""
        SELECT amount, ceil(100 * row_number() OVER (ORDER BY amount DESC) / count(*) OVER ())::int
                   AS cost_percentile
        FROM (SELECT sum(total_claim_cost) AS amount FROM encounters
              WHERE patient_id != '' AND total_claim_cost IS NOT NULL GROUP BY patient_id)""",
)

CONDITION_PREVALENCE_BY_COUNTY = build_model_query(
    """
    SELECT state, county, condition_code, count(*) AS case_count, population_count,
           count(*) / population_count AS prevalence
    FROM (SELECT *, count(*) OVER (PARTITION BY state, county) AS population_count FROM living)
    JOIN active USING (patient_id) GROUP BY state, county, condition_code, population_count""",
    living=_LIVING_PATIENTS,
    active=_ACTIVE_CONDITIONS,
)

AGE_STANDARDIZED_PREVALENCE = build_model_query(
    """
    SELECT state, condition_code, count(*) AS case_count, sum(1 / in_state) AS crude_rate,
           sum(1 / in_stratum * in_band / in_all) AS standardized_rate
    FROM population JOIN active USING (patient_id) GROUP BY ALL""",
    living=_LIVING_PATIENTS,
    active=_ACTIVE_CONDITIONS,
    population=f"""
        SELECT patient_id, state, count(*) OVER () AS in_all,
               count(*) OVER (PARTITION BY state) AS in_state,
               count(*) OVER (PARTITION BY age_group_id) AS in_band,
               count(*) OVER (PARTITION BY state, age_group_id) AS in_stratum
        FROM living JOIN age_group
          ON min_age < {age("birth_date", _REPORTING_DATE)} AND {age("birth_date", _REPORTING_DATE)} <= max_age""",
)

CONDITION_INCIDENCE_BY_MONTH = build_model_query(
    """
    SELECT *, sum(new_patients) OVER (PARTITION BY condition_code ORDER BY month_start)::bigint
                  AS cumulative_patients
    FROM (SELECT condition_code, date_trunc('month', onset)::date AS month_start,
                 count(*) AS new_patients
          FROM diagnoses WHERE onset IS NOT NULL GROUP BY ALL)""",
    diagnoses=_DIAGNOSES,
)

SURVIVAL_AFTER_DIAGNOSIS = build_model_query(
    """
    SELECT *, product(1 - deaths / at_risk)
                  OVER (PARTITION BY condition_code ORDER BY days_from_onset) AS survival
    FROM (SELECT condition_code, d.days::int AS days_from_onset, count(*) AS at_risk,
                 count(*) FILTER (f.died AND f.days = d.days) AS deaths
          FROM (SELECT DISTINCT condition_code, days FROM followed WHERE died) d
          JOIN followed f USING (condition_code) WHERE f.days >= d.days GROUP BY ALL)""",
    diagnoses=_DIAGNOSES,
    followed=f"""
        SELECT condition_code, coalesce(death_date <= {_REPORTING_DATE}, false) AS died,
               least(death_date, {_REPORTING_DATE}) - onset AS days
        FROM diagnoses JOIN patients USING (patient_id) WHERE days >= 0""",
)

COMORBIDITY_PAIRS = build_model_query(
    """
    SELECT a.condition_code AS code_a, b.condition_code AS code_b, count(*) AS pair_patients,
           a.n AS patients_a, b.n AS patients_b,
           count(*) * (SELECT count(DISTINCT patient_id) FROM diagnoses) / (a.n * b.n) AS lift
    FROM counted a JOIN counted b USING (patient_id) WHERE a.condition_code < b.condition_code
    GROUP BY code_a, code_b, a.n, b.n HAVING count(*) >= 5""",
    diagnoses=_DIAGNOSES,
    counted="SELECT *, count(*) OVER (PARTITION BY condition_code) AS n FROM diagnoses",
)

_IS_FREQUENT = "QUALIFY count(*) OVER (PARTITION BY codes) >= greatest(5, n / 100)"

FREQUENT_CONDITION_SETS = build_model_query(
    """
    SELECT codes AS condition_codes, len(codes)::int AS set_size, count(*) AS patient_count,
           count(*) / n AS support
    FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY codes, n""",
    diagnoses=_DIAGNOSES,
    sets_1=f"""
        FROM (SELECT patient_id, [condition_code] AS codes,
                     (SELECT count(DISTINCT patient_id) FROM diagnoses) AS n
              FROM diagnoses) {_IS_FREQUENT}""",
    **{
        f"sets_{size}": f"""
            FROM (SELECT patient_id, s.codes || one.codes AS codes, s.n
                  FROM sets_{size - 1} s JOIN sets_1 one USING (patient_id)
                  WHERE one.codes[1] > s.codes[-1]) {_IS_FREQUENT}"""
        for size in (2, 3, 4)
    },
)

_ORDER_BY_DISPENSES = (
    "ORDER BY total_dispenses DESC NULLS LAST, medication_description NULLS FIRST"
)

TOP_MEDICATIONS = build_model_query(f"""
    SELECT row_number() OVER ({_ORDER_BY_DISPENSES})::int AS position, *
    FROM (SELECT medication_description, sum(dispenses) AS total_dispenses
          FROM int_patient_medications GROUP BY ALL)
    QUALIFY position <= 200""")

TOP_MEDICATIONS_PER_AGE_GROUP = build_model_query(f"""
    SELECT age_group_id, age_group_name,
           row_number() OVER (PARTITION BY age_group_id {_ORDER_BY_DISPENSES})::int AS position,
           medication_description, total_dispenses, patient_count
    FROM (SELECT age_group_id, age_group_name, medication_description,
                 sum(dispenses) AS total_dispenses, count(DISTINCT patient_id) AS patient_count
          FROM int_patient_medications WHERE dispenses IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10""")

MEDICATIONS_BY_CONDITION = build_model_query("""
    SELECT c.code AS condition_code, m.code AS medication_code,
           count(DISTINCT encounter) AS encounter_count, condition_encounters,
           encounter_count / condition_encounters AS prescribed_share
    FROM (SELECT *, count(DISTINCT encounter) OVER (PARTITION BY code) AS condition_encounters
          FROM raw_conditions WHERE encounter != '' AND code != '') c
    JOIN raw_medications m USING (encounter) WHERE m.code != ''
    GROUP BY c.code, m.code, condition_encounters""")

MEDICATION_EPISODES = build_model_query(
    """
    SELECT patient_id, medication_code, min(day) AS episode_start, max(day) AS episode_end,
           sum(begun)::bigint AS prescription_count, count(*) AS covered_days,
           count(*) / (max(day) - min(day) + 1) AS covered_share
    FROM (SELECT *, count(*) FILTER (step > 31)
                        OVER (PARTITION BY patient_id, medication_code ORDER BY day) AS episode
          FROM steps)
    GROUP BY patient_id, medication_code, episode""",
    days_taken=_MEDICATION_DAYS,
    steps="""
        SELECT *,
               day - lag(day) OVER (PARTITION BY patient_id, medication_code ORDER BY day) AS step
        FROM days_taken""",
)

CONCURRENT_MEDICATION_LOAD = build_model_query(
    """
    SELECT patient_id, max(n) AS peak_load, first(day ORDER BY n DESC, day) AS peak_date,
           count(*) FILTER (n >= 5) AS polypharmacy_days
    FROM (SELECT patient_id, day, count(*) AS n FROM days_taken GROUP BY ALL) GROUP BY ALL""",
    days_taken=_MEDICATION_DAYS,
)

PATIENTS_BY_AGE_GROUP = build_model_query(f"""
    SELECT g.*, count(birth_date) AS patient_count
    FROM age_group g LEFT JOIN patients
      ON min_age < {age("birth_date", _REPORTING_DATE)} AND {age("birth_date", _REPORTING_DATE)} <= max_age
    GROUP BY ALL""")

PATIENT_SUMMARY = build_model_query("""
    SELECT patient_id, gender, birth_date, encounter_count, first_encounter_at, last_encounter_at,
           organization_count, condition_count, medication_count, claim_cost, medication_cost
    FROM patients p,
    LATERAL (SELECT count(*) AS encounter_count, min(start_at) AS first_encounter_at,
                    max(start_at) AS last_encounter_at, sum(total_claim_cost) AS claim_cost,
                    count(DISTINCT nullif(organization_id, '')) AS organization_count
             FROM encounters WHERE patient_id = p.patient_id),
    LATERAL (SELECT count(DISTINCT nullif(condition_code, '')) AS condition_count
             FROM conditions WHERE patient_id = p.patient_id),
    LATERAL (SELECT count(DISTINCT nullif(medication_code, '')) AS medication_count,
                    sum(total_cost) AS medication_cost
             FROM medications WHERE patient_id = p.patient_id)
    WHERE patient_id != ''""")

PATIENT_ADDRESS_HISTORY = build_model_query(
    """
    SELECT id AS patient_id, row_number() OVER history::int AS version_number,
           address, city, state, county, zip, ingested_at AS valid_from,
           lead(ingested_at) OVER history AS valid_to
    FROM moves WINDOW history AS (PARTITION BY id ORDER BY ingested_at)""",
    moves=f"""
        SELECT *, [address, city, state, county, zip] AS home
        FROM ({current("patients", "delivered_patients", per="ingested_at")}) WHERE id != ''
        QUALIFY home IS DISTINCT FROM lag(home) OVER (PARTITION BY id ORDER BY ingested_at)""",
)

PATIENT_IDENTITY_CLUSTERS = build_model_query(
    """
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT origin AS patient_id, min(id) AS cluster_id FROM reached GROUP BY ALL)""",
    known="FROM current_patients WHERE id != ''",
    links="""
        SELECT a.id AS a, b.id AS b FROM known a JOIN known b
          ON a.ssn = b.ssn AND a.ssn NOT IN ('', '000-00-0000')
          OR a.drivers = b.drivers AND a.drivers != ''
          OR a.passport = b.passport AND a.passport != ''""",
    reached="""
        SELECT id AS origin, id FROM known
        UNION SELECT origin, b FROM reached JOIN links ON a = id""",
)

# DuckDB measures edits in bytes, so every character is first replaced by a one-byte stand-in.
_TO_SINGLE_BYTE_CHARS = "array_to_string([chr(list_position(letters, c)) FOR c IN string_split({}, '')], '')"

LIKELY_DUPLICATE_PATIENTS = build_model_query(
    f"""
    SELECT patient_a, patient_b, birth_date,
           levenshtein({_TO_SINGLE_BYTE_CHARS.format("name_a")}, {_TO_SINGLE_BYTE_CHARS.format("name_b")})::int
               AS name_distance
    FROM (SELECT a.patient_id AS patient_a, b.patient_id AS patient_b, birth_date,
                 a.name AS name_a, b.name AS name_b,
                 list_sort(list_distinct(string_split(a.name || b.name, ''))) AS letters
          FROM named a JOIN named b USING (birth_date) WHERE a.patient_id < b.patient_id)
    WHERE name_distance <= 2""",
    named="""
        SELECT patient_id, birth_date, lower(first_name || ' ' || last_name) AS name FROM patients
        WHERE patient_id != '' AND first_name != '' AND last_name != ''""",
)

_HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

NEAREST_ORGANIZATION = build_model_query(f"""
    SELECT patient_id, organization_id,
           2 * 6371 * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, 0))) AS distance_km
    FROM (SELECT patient_id, organization_id,
                 sin(radians(o.lat - p.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(o.lat))
                     * sin(radians(o.lon - p.lon) / 2) ** 2 AS haversine
          FROM (FROM patients WHERE patient_id != '' AND {_HAS_VALID_COORDINATES}) p
          LEFT JOIN (FROM organizations WHERE organization_id != '' AND {_HAS_VALID_COORDINATES}) o ON true)
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY round(distance_km, 9), organization_id) = 1""")

ORGANIZATION_REFERRAL_RANK = build_model_query(
    """
    SELECT site AS organization_id, moves_in, moves_out, score
    FROM scores JOIN sites USING (site) WHERE iteration = 20""",
    steps="""
        SELECT organization_id AS site, lag(organization_id) OVER (
                   PARTITION BY patient_id ORDER BY start_at, organization_id) AS sender
        FROM encounters
        WHERE patient_id != '' AND organization_id != '' AND start_at IS NOT NULL""",
    moves="SELECT sender, site, count(*) AS moved FROM steps WHERE sender != site GROUP BY ALL",
    sites="""
        SELECT site, count(*) OVER () AS n,
               (SELECT coalesce(sum(moved), 0) FROM moves WHERE site = s.site)::bigint AS moves_in,
               (SELECT coalesce(sum(moved), 0) FROM moves WHERE sender = s.site)::bigint
                   AS moves_out
        FROM (SELECT DISTINCT site FROM steps) s""",
    shares="""
        SELECT s.site AS sender, r.site AS receiver, s.n,
               CASE WHEN s.moves_out = 0 THEN 1 / s.n ELSE coalesce(moved, 0) / s.moves_out END
                   AS portion
        FROM sites s JOIN sites r ON true
        LEFT JOIN moves m ON m.sender = s.site AND m.site = r.site""",
    scores="""
        SELECT 0 AS iteration, site, 1 / n AS score FROM sites
        UNION ALL
        SELECT iteration + 1, receiver, 0.15 / n + 0.85 * sum(score * portion)
        FROM scores JOIN shares ON sender = site WHERE iteration < 20
        GROUP BY iteration, receiver, n""",
)
