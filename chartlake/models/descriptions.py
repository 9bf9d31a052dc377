"""Column descriptions for the warehouse models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# "{it}" is a placeholder for the entity that a row represents, such as a patient or a prescription.
_AGE_TEMPLATE = "The patient's age in years when the {{it}} {}: the month boundaries since birth, over 12."
_DURATION_TEMPLATE = (
    "Hours from the start of the {it} to its stop; null while it lasts."
)
_COLUMN_DESCRIPTIONS = {
    "patient_id": "The id under which a site registered the patient.",
    "organization_id": "The id of the care site.",
    "provider_id": "The id of the clinician.",
    "encounter_id": "The id of the visit or stay.",
    "payer_id": "The id of the insurer that was billed.",
    "patient_medication_id": "A digest of encounter, product, start, stop, cost and fills.",
    "ingested_at": "The time of the batch that delivered this version of the {it}.",
    "birth_date_string": "The date of birth as it was delivered.",
    "birth_date": "The date of birth; null if it is missing or malformed.",
    "death_date_string": "The date of death as it was delivered; empty for the living.",
    "death_date": "The date of death; null for the living, or if it is malformed.",
    "social_security_number": "The social security number; 000-00-0000 stands for an unknown one.",
    "drivers_license": "The number of the driver's license.",
    "passport_number": "The number of the patient's passport.",
    "prefix": "The title before the patient's name.",
    "first_name": "The patient's given name.",
    "last_name": "The patient's family name.",
    "suffix": "What follows the patient's name, such as a degree.",
    "maiden_name": "The patient's family name before marriage.",
    "marital_status": "The code that tells whether the patient is married.",
    "race": "The race that the site recorded for the patient.",
    "ethnicity": "The ethnic group that the site recorded for the patient.",
    "gender": "The gender recorded for the {it}, usually F or M.",
    "birthplace": "The place where the patient was born, as free text.",
    "name": "The full name of the {it}.",
    "address": "The street address of the {it}.",
    "city": "The city of that address. Names recur across states.",
    "state": "The state of that address.",
    "county": "The county of that address. Names recur across states.",
    "zip_code": "The postal code of that address, with any leading zeros.",
    "lat": "The latitude of that address in degrees.",
    "lon": "The longitude of that address in degrees.",
    "healthcare_expenses": "What the patient's care has cost over their life.",
    "healthcare_coverage": "What insurers have paid for the patient over their life.",
    "phone": "The telephone number of the care site.",
    "revenue": "The revenue that the care site reports.",
    "utilization": "How much the care site is used, by its own report.",
    "speciality": "The clinician's field of medicine.",
    "start_at_string": "The time at which the {it} began, as it was delivered.",
    "start_at": "The instant at which the {it} began; null if it is malformed.",
    "start_date_string": "The day on which the {it} began, as it was delivered.",
    "start_date": "The day, in UTC, on which the {it} began.",
    "stop_at_string": "The time at which the {it} ended, as it was delivered.",
    "stop_at": "The instant at which the {it} ended; null while it lasts, or if it is malformed.",
    "stop_date_string": "The day on which the {it} ended, as it was delivered.",
    "stop_date": "The day, in UTC, on which the {it} ended; null while it lasts.",
    "encounter_class": "The setting of the visit, such as inpatient; capitalized after staging.",
    "encounter_code": "The code for the kind of visit.",
    "encounter_description": "The site's wording for the kind of visit.",
    "base_encounter_cost": "The list price of the encounter, before further services.",
    "total_claim_cost": "The amount claimed for the {it}.",
    "payer_coverage": "What the insurer paid for the {it}.",
    "reason_code": "The code of the condition that led to the {it}.",
    "reason_description": "The wording of the condition that led to the {it}.",
    "condition_code": "The code of the diagnosed condition.",
    "condition_description": "The wording of the condition; after staging, without its type.",
    "condition_description_type": "The type in the wording's parentheses, such as disorder.",
    "medication_code": "The code of the prescribed product.",
    "medication_description": "The name of the prescribed product.",
    "base_cost": "The price of one fill of the prescription.",
    "dispenses": "The number of times that the prescription was filled.",
    "total_cost": "The price of all fills of the prescription.",
    "age_group_id": "The number of the age band; an event's is that of the age at its start.",
    "age_group_name": "The short name of the age band.",
    "age_group_description": "The ages of the band in words.",
    "min_age": "The age in years above which the band begins.",
    "max_age": "The greatest age in years that is in the band.",
    "patient_age_at_encounter_start_years": _AGE_TEMPLATE.format("began"),
    "patient_age_at_encounter_stop_years": _AGE_TEMPLATE.format("ended"),
    "patient_age_at_condition_start_years": _AGE_TEMPLATE.format("began"),
    "patient_age_at_condition_stop_years": _AGE_TEMPLATE.format("ended"),
    "patient_age_at_medication_start_years": _AGE_TEMPLATE.format("began"),
    "patient_age_at_medication_stop_years": _AGE_TEMPLATE.format("ended"),
    "encounter_duration_hours": _DURATION_TEMPLATE,
    "condition_duration_hours": _DURATION_TEMPLATE,
    "medication_duration_hours": _DURATION_TEMPLATE,
    "encounter_duration_days": "Days of 24 hours from the start of the encounter to its stop.",
    "days_between_encounters": "Days since the patient's first encounter of this site and class.",
    "past_encounter_number": "Which earlier encounter the gap is measured from: always the first.",
    "encounter_count": "The number of encounters of this class that began in the period.",
    "readmission_encounter_count": "How many began at most 7 days after the first of their series.",
    "encounter_month_timestamp": "The first instant, in UTC, of the month.",
    "encounter_year_number": "The calendar year of the month.",
    "encounter_month_number": "The number of the month, from 1 to 12.",
    "encounter_month_short_name": "The English name of the month in three letters.",
    "encounter_month_full_name": "The English name of the month in full.",
    "total_dispenses": "The fills of all prescriptions of this product, age band and start day.",
}
# Maps a substring of the model name to the entity its rows represent. The first match is used.
_SUBJECTS = {
    "by_month": "month's encounters",
    "encounter": "encounter",
    "condition": "condition",
    "medication": "prescription",
    "organization": "care site",
    "provider": "clinician",
    "patient": "patient",
    "age_group": "age band",
}


def with_column_comments(df: DataFrame, model_name: str) -> DataFrame:
    """Return the DataFrame with each column's description set as its schema comment."""
    subject = next(
        entity for substring, entity in _SUBJECTS.items() if substring in model_name
    )

    def add_comment(field: StructField) -> StructField:
        comment = _COLUMN_DESCRIPTIONS[field.name].format(it=subject)
        return StructField(
            field.name, field.dataType, field.nullable, {"comment": comment}
        )

    return df.to(StructType(list(map(add_comment, df.schema))))
