"""Readmission reports: encounter gaps, early returns and readmission rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import non_blank
from chartlake.functions.times import days_between, utc_date
from chartlake.models.marts import READMISSION_DAYS, VISIT_SERIES_KEY
from chartlake.operators.sequences import (
    with_earliest_row,
    with_event_within,
    with_previous_time,
)

ROUTINE_CLASSES = ("Ambulatory", "Outpatient")
EARLY_RETURN_DAYS = 8
READMISSION_WINDOW = timedelta(days=30)


def compute_gaps_to_first(encounters: DataFrame) -> DataFrame:
    """Pair each encounter with the earliest in its visit series and compute the gap in days."""
    encounter_pairs = with_earliest_row(
        encounters, VISIT_SERIES_KEY, "start_at", ["encounter_id", "stop_at"], "past"
    )
    return encounter_pairs.select(
        "encounter_id",
        *VISIT_SERIES_KEY,
        "encounter_code",
        "encounter_description",
        "start_at",
        "stop_at",
        *(
            F.col(f"past.{c}").alias(f"past_{c}")
            for c in ("encounter_id", "start_at", "stop_at")
        ),
        days_between("past.start_at", "start_at").alias("days_between_encounters"),
    ).orderBy(F.desc("patient_id"), "start_at", "encounter_id")


def compute_gaps_to_previous(encounters: DataFrame) -> DataFrame:
    """Compute the days between each encounter and the previous one in its visit series."""
    gap_days = days_between("previous_start_at", "start_at")
    return with_previous_time(
        encounters, VISIT_SERIES_KEY, "start_at", "previous_start_at"
    ).select(
        "encounter_id",
        *VISIT_SERIES_KEY,
        "start_at",
        "previous_start_at",
        gap_days.alias("days_since_previous"),
        F.coalesce(gap_days <= READMISSION_DAYS, F.lit(False)).alias("is_readmission"),
    )


def aggregate_by_class(daily_readmissions: DataFrame) -> DataFrame:
    """Sum the daily readmission mart by encounter class across all dates."""
    count_columns = ("readmission_encounter_count", "encounter_count")
    return daily_readmissions.groupBy("encounter_class").agg(
        *(F.sum(c).alias(c) for c in count_columns)
    )


def find_early_returns(encounter_facts: DataFrame) -> DataFrame:
    """Find non-routine encounters less than eight days after the first in their visit series."""
    is_routine = F.col("encounter_class").isin(*ROUTINE_CLASSES)
    is_early = F.col("days_between_encounters") < EARLY_RETURN_DAYS
    return encounter_facts.where(is_early & ~is_routine).select(
        "encounter_id",
        *VISIT_SERIES_KEY,
        "start_at",
        "stop_at",
        "total_claim_cost",
        "days_between_encounters",
    )


def compute_inpatient_readmission_rates(stays: DataFrame) -> DataFrame:
    """Compute the 30-day rate of readmission to any site, per discharging site and year."""
    valid_stays = stays.where(non_blank("patient_id"))
    flagged_stays = with_event_within(
        valid_stays,
        ["patient_id"],
        "stop_at",
        "start_at",
        READMISSION_WINDOW,
        "readmitted",
    )
    discharge_year = F.year(utc_date("stop_at")).alias("discharge_year")
    return flagged_stays.groupBy("organization_id", discharge_year).agg(
        F.count("*").alias("stay_count"),
        F.count_if("readmitted").alias("readmitted_count"),
        (F.count_if("readmitted") / F.count("*")).alias("readmission_rate"),
    )
