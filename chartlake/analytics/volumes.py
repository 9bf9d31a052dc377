"""Encounter and patient volumes by organization, region and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.text import non_blank
from chartlake.functions.times import month_start
from chartlake.operators.joins import salted_lookup, skew_join

# 2 ** 13 HyperLogLog registers give a standard error of about 1.1%.
_SKETCH_PRECISION = 13


def aggregate_by_facility_and_specialty(
    encounters: DataFrame, organizations: DataFrame, providers: DataFrame
) -> DataFrame:
    """Aggregate monthly encounters, patients and cost by organization, specialty and class.

    Encounters with an unmatched provider or organization ID are still counted.
    """
    specialties = providers.select("provider_id", "speciality")
    group_keys = ["organization_id", "speciality", "encounter_class", "month_start"]
    totals = (
        salted_lookup(
            encounters, specialties, ["provider_id"], "left", ["encounter_id"]
        )
        .withColumn("month_start", month_start("start_date"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            F.sum("total_claim_cost").alias("total_claim_cost"),
        )
    )
    organization_names = organizations.selectExpr(
        "organization_id", "name AS organization_name"
    )
    enriched_totals = skew_join(totals, organization_names, ["organization_id"], "left")
    return enriched_totals.select(
        "organization_id", "organization_name", *totals.columns[1:]
    )


def roll_up_by_region(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Roll up yearly encounters, patients and cost by patient county, state and country.

    Each patient belongs to one county, so after pre-aggregating by patient and year, row counts
    equal exact distinct patient counts at every level.
    """
    year_column = "encounter_year"
    patient_years = encounters.groupBy(
        "patient_id", F.year("start_date").alias(year_column)
    ).agg(F.count("*").alias("encounters"), F.sum("total_claim_cost").alias("cost"))
    with_region = patient_years.join(
        patients.select("patient_id", "state", "county"), "patient_id"
    )
    grouping_sets = [
        ("state", "county", year_column),
        ("state", year_column),
        (year_column,),
    ]
    area_level = F.expr(
        "elt(1 + grouping(state) + grouping(county), 'county', 'state', 'country')"
    )
    totals = with_region.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("encounters").alias("encounter_count"),
        F.count("*").alias("patient_count"),
        F.sum("cost").alias("total_claim_cost"),
        area_level.alias("area_level"),
    )
    return totals.select("area_level", *totals.columns[:-1])


def count_by_site_and_month(encounters: DataFrame) -> DataFrame:
    """Return ``encounter_count`` per organization and month, omitting empty months."""
    valid_encounters = encounters.where(
        non_blank("organization_id") & F.isnotnull("start_date")
    )
    month = month_start("start_date").alias("month_start")
    return valid_encounters.groupBy("organization_id", month).agg(
        F.count("*").alias("encounter_count")
    )


def fill_month_gaps(monthly_counts: DataFrame) -> DataFrame:
    """Zero-fill missing months between each organization's first and last month."""
    window = Window.partitionBy("organization_id").orderBy("month_start")
    months_to_next = F.months_between(
        F.lead("month_start").over(window), "month_start"
    ).cast("int")
    return (
        monthly_counts.withColumn("span", F.coalesce(months_to_next, F.lit(1)))
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "organization_id",
            "add_months(month_start, later) AS month_start",
            "if(later = 0, encounter_count, 0) AS encounter_count",
        )
    )


def compute_site_trends(encounters: DataFrame) -> DataFrame:
    """Return gap-filled monthly encounter counts per organization.

    Includes a three-month moving average and the year-over-year change.
    """
    window = Window.partitionBy("organization_id").orderBy("month_start")
    monthly_series = fill_month_gaps(count_by_site_and_month(encounters)).withColumns(
        {
            "moving_average": F.avg("encounter_count").over(window.rowsBetween(-2, 0)),
            "prior_year_count": F.lag("encounter_count", 12).over(window),
        }
    )
    yoy_change = F.expr(
        "try_divide(encounter_count - prior_year_count, prior_year_count)"
    )
    return monthly_series.withColumn("year_over_year", yoy_change)


def estimate_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Count encounters and estimate distinct patients over a cube of organization and year.

    One HyperLogLog sketch is built per organization and year. Subtotals and the grand total merge
    those sketches instead of rescanning the encounters. Encounter counts are exact.
    """
    valid_encounters = encounters.where(
        non_blank("patient_id", "organization_id") & F.isnotnull("start_date")
    )
    sketches = valid_encounters.groupBy(
        "organization_id", F.year("start_date").alias("encounter_year")
    ).agg(
        F.count("*").alias("encounters"),
        F.hll_sketch_agg("patient_id", _SKETCH_PRECISION).alias("patients"),
    )
    return sketches.cube("organization_id", "encounter_year").agg(
        F.sum("encounters").alias("encounter_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patient_estimate"),
    )
