"""Marts: the dimensions and facts of the star schema, built from the intermediate models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.age_bands import BAND_COLUMNS
from chartlake.functions.times import days_between, month_start, utc_midnight
from chartlake.operators.joins import skew_join, within_broadcast_threshold
from chartlake.operators.sequences import with_earliest_time, with_previous_time

# Encounters count as repeat visits only if they match on these columns.
VISIT_SERIES_KEY = ("patient_id", "organization_id", "encounter_class")
VISIT_COLUMNS = ("encounter_id", *VISIT_SERIES_KEY, "start_at")
READMISSION_DAYS = 7

# PII columns that identify a patient or a location more specific than a county.
DIRECT_IDENTIFIERS = (
    "social_security_number",
    "drivers_license",
    "passport_number",
    "prefix",
    "first_name",
    "last_name",
    "suffix",
    "maiden_name",
    "birthplace",
    "address",
    "city",
    "zip_code",
    "lat",
    "lon",
)


def drop_direct_identifiers(patients: DataFrame) -> DataFrame:
    """Drop government IDs, names and sub-county locations from the patient dimension."""
    return patients.drop(*DIRECT_IDENTIFIERS)


def condition_dimension(conditions: DataFrame) -> DataFrame:
    """Return the distinct conditions. A code with multiple descriptions has multiple rows."""
    return conditions.select(
        "condition_code", "condition_description", "condition_description_type"
    ).distinct()


def medication_dimension(medications: DataFrame) -> DataFrame:
    """Return the distinct medications. A code with multiple descriptions has multiple rows."""
    return medications.select("medication_code", "medication_description").distinct()


def encounter_fact(
    encounters: DataFrame,
    since: Literal["earliest", "previous"] = "earliest",
    visits: DataFrame | None = None,
) -> DataFrame:
    """Add the days since a prior encounter with the same patient, organization and class.

    The marts measure from the earliest prior encounter; ``since="previous"`` measures from the
    most recent one. ``visits`` is an optional, cheaper source of the encounters' ``VISIT_COLUMNS``.
    """
    if since == "earliest":
        visits = (encounters if visits is None else visits).select(*VISIT_COLUMNS)
        with_prior_df = with_earliest_time(
            encounters, VISIT_SERIES_KEY, "start_at", "past_start_at", visits
        )
    else:
        with_prior_df = with_previous_time(
            encounters, VISIT_SERIES_KEY, "start_at", "past_start_at"
        )
    return with_prior_df.select(
        *encounters.columns,
        days_between("past_start_at", "start_at").alias("days_between_encounters"),
        F.lit(1).alias("past_encounter_number"),
    )


def daily_readmissions(encounter_facts: DataFrame) -> DataFrame:
    """Count encounters and readmissions per encounter class and day."""
    is_readmission = F.col("days_between_encounters") <= READMISSION_DAYS
    return encounter_facts.groupBy("encounter_class", "start_date").agg(
        F.count_if(is_readmission).alias("readmission_encounter_count"),
        F.count("*").alias("encounter_count"),
    )


def monthly_encounters(
    encounters: DataFrame, group: Sequence[str] = ("encounter_class",)
) -> DataFrame:
    """Aggregate encounter count and claim cost per group and month, with calendar attributes."""
    monthly_totals = encounters.groupBy(
        *group, month_start("start_date").alias("month")
    ).agg(
        F.count("*").alias("encounter_count"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
    )
    return monthly_totals.select(
        *group,
        utc_midnight("month").alias("encounter_month_timestamp"),
        "encounter_count",
        "total_claim_cost",
        F.year("month").alias("encounter_year_number"),
        F.month("month").alias("encounter_month_number"),
        F.date_format("month", "MMM").alias("encounter_month_short_name"),
        F.date_format("month", "MMMM").alias("encounter_month_full_name"),
    )


def condition_fact(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add the encounter class to each condition, dropping those with no matching encounter."""
    # Spark underestimates ID column sizes in a compressed table and would broadcast millions of rows.
    encounter_classes = encounters.select("encounter_id", "encounter_class")
    if not any(map(within_broadcast_threshold, (conditions, encounters))):
        encounter_classes = encounter_classes.hint("merge")
    return skew_join(conditions, encounter_classes, ["encounter_id"])


def dispenses_by_age_group(medications: DataFrame) -> DataFrame:
    """Sum dispenses per medication, age band and start date."""
    return medications.groupBy(
        "medication_code", "medication_description", *BAND_COLUMNS, "start_date"
    ).agg(F.sum("dispenses").alias("total_dispenses"))
