"""Inpatient census and length-of-stay metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import utc_date
from chartlake.operators.intervals import split_into_disjoint_intervals
from chartlake.operators.ranking import compute_exact_distribution


def filter_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Return completed inpatient encounters with a non-negative duration."""
    return encounters.where("encounter_class = 'Inpatient' AND stop_at >= start_at")


def compute_daily_census(encounters: DataFrame) -> DataFrame:
    """Count occupied beds, admissions and discharges per organization and day.

    Stays are aggregated into disjoint intervals before being exploded into days, so a long stay
    is no more expensive to process than a short one.
    """
    stays = filter_inpatient_stays(encounters).select(
        "organization_id",
        utc_date("start_at").alias("first_day"),
        utc_date("stop_at").alias("last_day"),
    )
    return (
        split_into_disjoint_intervals(stays, ["organization_id"])
        .selectExpr("*", "explode(sequence(0, datediff(last_day, first_day))) AS day")
        .withColumn("census_date", F.date_add("first_day", F.col("day")))
        .selectExpr(
            "organization_id",
            "census_date",
            "depth AS stay_count",
            "if(census_date = first_day, opened, 0) AS admissions",
            "if(census_date = last_day, closed, 0) AS discharges",
        )
    )


def compute_duration_percentiles(encounters: DataFrame) -> DataFrame:
    """Compute the exact mean, median and p90 duration per encounter class and age group."""
    duration_column = "encounter_duration_hours"
    return compute_exact_distribution(
        encounters.where(F.col(duration_column) >= 0),
        ["encounter_class", "age_group_id"],
        duration_column,
        {"median_hours": 50, "p90_hours": 90},
    ).withColumnsRenamed({"count": "encounter_count", "mean": "mean_hours"})
