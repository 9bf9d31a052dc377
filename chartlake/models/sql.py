"""The models stated in plain DuckDB SQL over the raw tables. The tests hold the jobs to these."""

from __future__ import annotations

from chartlake.entities import get_entity

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"


def as_date(text: str) -> str:
    """SQL for the date that a raw text stands for, or null."""
    valid = f"regexp_full_match({text}, '{_DATE_PATTERN}') AND {text} >= '0001'"
    return f"CASE WHEN {valid} THEN try_cast({text} AS date) END"


def as_time(text: str) -> str:
    """SQL for the UTC time that a raw text stands for, or null."""
    valid = f"regexp_full_match({text}, '{_DATE_PATTERN}([T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?') AND {text} >= '0001'"
    clock = f"try_cast(regexp_replace({text}, '(Z|[+-]..:..)$', '') AS timestamp)"
    offset = f"try_cast(ltrim(regexp_extract({text}, '[+-]..:..$'), '+') || ':00' AS interval)"
    return f"CASE WHEN {valid} THEN {clock} - coalesce({offset}, INTERVAL 0 HOUR) END"


def as_number(text: str) -> str:
    """SQL for the number that a raw text stands for, or null."""
    valid = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {valid} THEN try_cast(trim({text}) AS decimal(38, 9)) END"


def class_label(text: str) -> str:
    """SQL for the label of a raw encounter class, letter by letter."""
    word_break = rf"{_WHITESPACE_PATTERN}|[!-&(-/:-<>-@\[-_{{-~]"
    starts_word = (
        f"i = 1 OR regexp_full_match(substr({text}, i - 1, 1), '{word_break}')"
    )
    letter = f"lambda c, i: CASE WHEN {starts_word} THEN upper(c) ELSE c END"
    return f"array_to_string(list_transform(string_split(lower({text}), ''), {letter}), '')"


def age(birth: str, day: str) -> str:
    """SQL for the age in years, by month boundaries."""
    return f"(12 * (year({day}) - year({birth})) + month({day}) - month({birth})) / 12"


def seconds_between(start: str, stop: str) -> str:
    """SQL for the whole seconds between two times."""
    return (
        f"(epoch(date_trunc('second', {stop})) - epoch(date_trunc('second', {start})))"
    )


def _timestamp_columns(name: str) -> str:
    return f"""{name} AS {name}_at_string, {as_time(name)} AS {name}_at,
        {name}_at::date AS {name}_date"""


def _numeric_columns(*names: str) -> str:
    return ", ".join(f"{as_number(name)} AS {name}" for name in names)


RECORD_KEYS = {
    "patients": "id",
    "organizations": "id",
    "providers": "id",
    "encounters": "id",
    "conditions": "encounter, code",
    "medications": f"""encounter, code, {as_time("start")}, {as_time("stop")},
        {as_number("base_cost")}, {as_number("dispenses")}""",
}

_STAGING_COLUMNS = {
    "patients": f"""id AS patient_id,
        birthdate AS birth_date_string, {as_date("birthdate")} AS birth_date,
        deathdate AS death_date_string, {as_date("deathdate")} AS death_date,
        ssn AS social_security_number, drivers AS drivers_license, passport AS passport_number,
        prefix, first AS first_name, last AS last_name, suffix, maiden AS maiden_name,
        marital AS marital_status, race, ethnicity, gender, birthplace, address, city, state,
        county, zip AS zip_code,
        {_numeric_columns("lat", "lon", "healthcare_expenses", "healthcare_coverage")}""",
    "organizations": f"""id AS organization_id, name, address, city, state, zip AS zip_code,
        {_numeric_columns("lat", "lon")}, phone, {_numeric_columns("revenue", "utilization")}""",
    "providers": f"""id AS provider_id, organization AS organization_id, name, gender, speciality,
        address, city, state, zip AS zip_code, {_numeric_columns("lat", "lon")}""",
    "encounters": f"""id AS encounter_id, {_timestamp_columns("start")}, {_timestamp_columns("stop")},
        patient AS patient_id, organization AS organization_id, provider AS provider_id,
        payer AS payer_id, encounterclass AS encounter_class, code AS encounter_code,
        description AS encounter_description,
        {_numeric_columns("base_encounter_cost", "total_claim_cost", "payer_coverage")},
        reasoncode AS reason_code, reasondescription AS reason_description""",
    "conditions": f"""patient AS patient_id, encounter AS encounter_id, code AS condition_code,
        description AS condition_description,
        start AS start_date_string, {as_date("start")} AS start_date,
        stop AS stop_date_string, {as_date("stop")} AS stop_date""",
    "medications": f"""patient AS patient_id, payer AS payer_id, encounter AS encounter_id,
        code AS medication_code, description AS medication_description,
        {_numeric_columns("base_cost", "payer_coverage", "dispenses")},
        {as_number("totalcost")} AS total_cost, {_timestamp_columns("start")}, {_timestamp_columns("stop")},
        reasoncode AS reason_code, reasondescription AS reason_description""",
}

_PRESCRIPTION_KEY = (
    "encounter_id",
    "medication_code",
    "epoch_us(start_at)",
    "epoch_us(stop_at)",
    "base_cost",
    "dispenses",
)
_AGE_BAND_COLUMNS = "age_group_id, age_group_name, age_group_description"
_HAS_TYPE = "condition_description LIKE '%(%)'"


def _age_columns(event: str) -> str:
    return f"""{age("birth_date", "start_date")} AS patient_age_at_{event}_start_years,
        {age("birth_date", "stop_date")} AS patient_age_at_{event}_stop_years"""


_ENRICHED_COLUMNS = {
    "encounters": f"""encounter_id, start_at, start_date, stop_at, stop_date, {_age_columns("encounter")},
        {seconds_between("start_at", "stop_at")} / 3600 AS encounter_duration_hours,
        encounter_duration_hours / 24 AS encounter_duration_days,
        patient_id, organization_id, provider_id, payer_id,
        {class_label("encounter_class")} AS encounter_class, encounter_code, encounter_description,
        base_encounter_cost, total_claim_cost, payer_coverage, reason_code, reason_description,
        e.ingested_at""",
    "conditions": rf"""patient_id, encounter_id, condition_code,
        CASE WHEN {_HAS_TYPE}
             THEN nullif(regexp_extract(condition_description, '\(([^)]+)\)', 1), '')
             ELSE '' END AS condition_description_type,
        CASE WHEN {_HAS_TYPE}
             THEN regexp_replace(
                 regexp_replace(condition_description, '{_WHITESPACE_PATTERN}*\([^)]*\)', '', 'g'),
                 '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')
             ELSE condition_description END AS condition_description,
        start_date, stop_date, e.ingested_at, {_age_columns("condition")},
        24 * (stop_date - start_date)::double AS condition_duration_hours""",
    "medications": f"""e.*, {_age_columns("medication")},
        {seconds_between("start_at", "stop_at")} / 3600 AS medication_duration_hours""",
}


def current(entity: str, rows: str, per: str = "") -> str:
    """SQL for the current raw row of each record in ``rows``, optionally ``per`` more columns."""
    ties = ", ".join(
        f"{column} DESC NULLS LAST" for column in get_entity(entity).columns
    )
    return f"""
        FROM {rows} QUALIFY row_number() OVER (
            PARTITION BY {RECORD_KEYS[entity]} {per and ", " + per}
            ORDER BY ingested_at DESC, {ties}) = 1"""


def staged(entity: str, rows: str) -> str:
    """SQL for the staged form of the raw ``rows``."""
    typed = f"SELECT {_STAGING_COLUMNS[entity]}, ingested_at FROM {rows}"
    if entity != "medications":
        return typed
    quoted = """coalesce('"' || replace({}::text, '"', '""') || '"', '')"""
    parts = ", ".join(map(quoted.format, _PRESCRIPTION_KEY))
    return f"SELECT md5(concat_ws(',', {parts})) AS patient_medication_id, * FROM ({typed})"


def build_event_model_sql(entity: str, events: str, patients: str) -> str:
    """SQL for the model of the raw ``events``, given the raw ``patients``."""
    return f"""
        SELECT {_ENRICHED_COLUMNS[entity]}, {_AGE_BAND_COLUMNS}
        FROM ({staged(entity, f"({current(entity, events)})")}) e
        JOIN (SELECT id AS patient_id, {as_date("birthdate")} AS birth_date
              FROM ({current("patients", patients)})) USING (patient_id)
        JOIN age_group ON min_age < {age("birth_date", "start_date")}
                      AND {age("birth_date", "start_date")} <= max_age"""


_MODEL_CTES = {
    "age_group": """
        SELECT id AS age_group_id, name AS age_group_name, low::double AS min_age,
               high::double AS max_age, description AS age_group_description
        FROM (VALUES
            (1, 'infant', -0.001, 1, '0-1 (Infant)'),
            (2, 'toddler', 1, 5, '1-4 (Toddler)'),
            (3, 'child', 5, 13, '5-12 (Child)'),
            (4, 'adolescent', 13, 18, '13-17 (Adolescent)'),
            (5, 'young_adult', 18, 26, '18-25 (Young Adult)'),
            (6, 'adult', 26, 45, '26-44 (Adult)'),
            (7, 'middle_age', 45, 65, '45-64 (Middle Age)'),
            (8, 'senior', 65, 120, '65+ (Senior)'),
            (9, 'invalid', -999, -0.001, 'Invalid Age')) t(id, name, low, high, description)""",
    **{
        f"delivered_{e}": f"""
            SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM raw_{e}"""
        for e in RECORD_KEYS
    },
    **{f"current_{e}": current(e, f"delivered_{e}") for e in RECORD_KEYS},
    **{f"stg_{e}": staged(e, f"delivered_{e}") for e in RECORD_KEYS},
    **{e: staged(e, f"current_{e}") for e in RECORD_KEYS if e != "encounters"},
    "encounters": f"""
        SELECT * REPLACE ({class_label("encounter_class")} AS encounter_class)
        FROM ({staged("encounters", "current_encounters")})""",
    **{
        f"int_patient_{e}": build_event_model_sql(
            e, f"delivered_{e}", "delivered_patients"
        )
        for e in _ENRICHED_COLUMNS
    },
    "fact_patient_encounters": f"""
        SELECT * EXCLUDE past, {seconds_between("past", "start_at")} / 86400 AS days_between_encounters,
               1 AS past_encounter_number
        FROM (SELECT e.*, (SELECT min(p.start_at) FROM int_patient_encounters p
                           WHERE p.patient_id = e.patient_id
                             AND p.organization_id = e.organization_id
                             AND p.encounter_class = e.encounter_class
                             AND p.start_at < e.start_at) AS past
              FROM int_patient_encounters e)""",
}


def build_model_query(select: str, **steps: str) -> str:
    """A whole statement in which ``select`` can read the models and its own named ``steps``.

    ``delivered_<entity>`` holds all raw rows, ``current_<entity>`` the current raw rows, and the
    bare entity name the current rows in staged form.
    """
    named = ",\n".join(
        f"{name} AS ({body})" for name, body in (_MODEL_CTES | steps).items()
    )
    return f"WITH RECURSIVE {named}\n{select}"


STG_PATIENTS = build_model_query("FROM stg_patients")
STG_ORGANIZATIONS = build_model_query("FROM stg_organizations")
STG_PROVIDERS = build_model_query("FROM stg_providers")
STG_ENCOUNTERS = build_model_query("FROM stg_encounters")
STG_CONDITIONS = build_model_query("FROM stg_conditions")
STG_MEDICATIONS = build_model_query("FROM stg_medications")

INT_PATIENTS = build_model_query("FROM patients")
INT_ORGANIZATIONS = build_model_query("SELECT * EXCLUDE utilization FROM organizations")
INT_PROVIDERS = build_model_query("FROM providers")
INT_PATIENT_ENCOUNTERS = build_model_query("FROM int_patient_encounters")
INT_PATIENT_CONDITIONS = build_model_query("FROM int_patient_conditions")
INT_PATIENT_MEDICATIONS = build_model_query("FROM int_patient_medications")

DIM_CONDITIONS = build_model_query("""
    SELECT DISTINCT condition_code, condition_description, condition_description_type
    FROM int_patient_conditions""")

DIM_MEDICATIONS = build_model_query(
    """
    SELECT DISTINCT medication_code, medication_description FROM int_patient_medications"""
)

DIM_PATIENTS_RESTRICTED = build_model_query("""
    SELECT * EXCLUDE (social_security_number, drivers_license, passport_number, prefix, first_name,
                      last_name, suffix, maiden_name, birthplace, address, city, zip_code, lat, lon)
    FROM patients""")

FACT_PATIENT_ENCOUNTERS = build_model_query("FROM fact_patient_encounters")
FACT_PATIENT_MEDICATIONS = INT_PATIENT_MEDICATIONS

FACT_ENCOUNTER_READMISSIONS = build_model_query("""
    SELECT encounter_class, start_date,
           count(*) FILTER (days_between_encounters <= 7) AS readmission_encounter_count,
           count(*) AS encounter_count
    FROM fact_patient_encounters GROUP BY ALL""")

FACT_ENCOUNTERS_BY_MONTH = build_model_query("""
    SELECT encounter_class, month::timestamp AS encounter_month_timestamp,
           count(*) AS encounter_count, sum(total_claim_cost) AS total_claim_cost,
           year(month)::int AS encounter_year_number, month(month)::int AS encounter_month_number,
           strftime(month, '%b') AS encounter_month_short_name,
           strftime(month, '%B') AS encounter_month_full_name
    FROM (SELECT *, date_trunc('month', start_date) AS month FROM int_patient_encounters)
    GROUP BY encounter_class, month""")

FACT_PATIENT_CONDITIONS = build_model_query("""
    SELECT c.*, e.encounter_class
    FROM int_patient_conditions c JOIN int_patient_encounters e USING (encounter_id)""")

FACT_MEDICATIONS_BY_AGE_GROUP = build_model_query(f"""
    SELECT medication_code, medication_description, {_AGE_BAND_COLUMNS}, start_date,
           sum(dispenses) AS total_dispenses
    FROM int_patient_medications GROUP BY ALL""")
