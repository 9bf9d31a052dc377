"""Condition epidemiology: prevalence, incidence, survival and comorbidity."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.age_bands import band_id, has_band
from chartlake.functions.text import non_blank
from chartlake.functions.times import age_in_years, month_start
from chartlake.operators.itemsets import find_frequent_itemsets
from chartlake.operators.joins import skew_join
from chartlake.workspace import materialize

# Minimum number of patients required to report a combination of conditions.
MIN_PATIENTS = 5


def compute_county_prevalence(
    patients: DataFrame, conditions: DataFrame, as_of: date
) -> DataFrame:
    """Compute each condition's prevalence among living patients per county on ``as_of``."""
    county_keys = ["state", "county"]
    population = _filter_living_patients(patients, as_of).select(
        "patient_id", *county_keys
    )
    county_sizes = population.groupBy(*county_keys).agg(
        F.count("*").alias("population_count")
    )
    case_counts = _count_active_cases(population, conditions, as_of, county_keys)
    return skew_join(
        case_counts, county_sizes, county_keys, nulls_match=True
    ).withColumn("prevalence", F.expr("case_count / population_count"))


def compute_standardized_prevalence(
    patients: DataFrame, conditions: DataFrame, as_of: date
) -> DataFrame:
    """Compute prevalence per state, both crude and age-standardized to the overall population."""
    stratum_keys = ["state", "band"]
    population = (
        _filter_living_patients(patients, as_of)
        .withColumn("age", age_in_years("birth_date", F.lit(as_of)))
        .where(has_band(F.col("age")))
        .select("patient_id", "state", band_id(F.col("age")).alias("band"))
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(F.count("*").alias("people"))
    # One row per age band, so the unpartitioned window and the broadcast are safe.
    standard_weights = (
        stratum_sizes.groupBy("band")
        .agg(F.sum("people").alias("people"))
        .selectExpr("band", "people / sum(people) OVER () AS band_share")
    )
    strata = stratum_sizes.join(F.broadcast(standard_weights), "band").withColumn(
        "state_people", F.sum("people").over(Window.partitionBy("state"))
    )
    case_counts = _count_active_cases(population, conditions, as_of, stratum_keys)
    return (
        skew_join(case_counts, strata, stratum_keys, nulls_match=True)
        .groupBy("state", "condition_code")
        .agg(
            F.sum("case_count").alias("case_count"),
            F.expr("sum(case_count) / max(state_people)").alias("crude_rate"),
            F.expr("sum(case_count / people * band_share)").alias("standardized_rate"),
        )
    )


def compute_monthly_incidence(conditions: DataFrame) -> DataFrame:
    """Count newly diagnosed patients per condition and month, with a running total."""
    month = month_start("onset").alias("month_start")
    monthly_onsets = _get_first_onsets(conditions).groupBy("condition_code", month)
    cumulative_window = Window.partitionBy("condition_code").orderBy("month_start")
    return monthly_onsets.agg(F.count("*").alias("new_patients")).withColumn(
        "cumulative_patients", F.sum("new_patients").over(cumulative_window)
    )


def estimate_survival_curves(
    patients: DataFrame, conditions: DataFrame, as_of: date
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves from first diagnosis, right-censored at ``as_of``.

    Patients are pre-aggregated by follow-up duration, so each window partition has one row per
    duration in days rather than one per patient.
    """
    observed_death_date = F.when(F.col("death_date") <= as_of, F.col("death_date"))
    death_dates = patients.select("patient_id", observed_death_date.alias("death"))
    follow_up_days = F.datediff(F.coalesce("death", F.lit(as_of)), "onset")
    exit_counts = (
        skew_join(_get_first_onsets(conditions), death_dates, ["patient_id"])
        .where(follow_up_days >= 0)
        .groupBy("condition_code", follow_up_days.alias("days_from_onset"))
        .agg(F.count("*").alias("exits"), F.count("death").alias("deaths"))
    )
    window = Window.partitionBy("condition_code")
    survival = F.product(F.expr("1 - deaths / at_risk")).over(
        window.orderBy("days_from_onset")
    )
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("exits").over(window.orderBy(F.desc("days_from_onset")))
        )
        .where("deaths > 0")
        .select("condition_code", "days_from_onset", "at_risk", "deaths")
        .withColumn("survival", survival)
    )


def find_comorbidity_pairs(
    conditions: DataFrame, min_patients: int = MIN_PATIENTS
) -> DataFrame:
    """Find pairs of conditions that co-occur in patients and compute their lift."""
    baskets, patient_count = _build_diagnosis_baskets(conditions)
    code_counts, pairs = find_frequent_itemsets(baskets, min_patients, max_size=2)
    pairs = pairs.toDF("code_a", "code_b", "pair_patients")
    for side in "ab":
        pairs = skew_join(
            pairs,
            code_counts.toDF(f"code_{side}", f"patients_{side}"),
            [f"code_{side}"],
        )
    lift = F.expr(
        f"double(pair_patients) * {patient_count} / (double(patients_a) * patients_b)"
    )
    return pairs.withColumn("lift", lift)


def find_frequent_condition_sets(
    conditions: DataFrame,
    min_patients: int = MIN_PATIENTS,
    min_support_pct: int = 1,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of two or more conditions that meet the minimum patient count and support."""
    baskets, patient_count = _build_diagnosis_baskets(conditions)
    min_count = max(min_patients, (patient_count * min_support_pct + 99) // 100)
    _, *levels = find_frequent_itemsets(baskets, min_count, max_size)
    itemsets = (
        level.select(F.array(*level.columns[:-1]), "basket_count") for level in levels
    )
    itemset_counts = reduce(DataFrame.union, itemsets).toDF(
        "condition_codes", "patient_count"
    )
    return itemset_counts.select(
        "condition_codes",
        F.size("condition_codes").alias("set_size"),
        "patient_count",
        (F.col("patient_count") / patient_count).alias("support"),
    )


def _filter_living_patients(patients: DataFrame, as_of: date) -> DataFrame:
    is_deceased = F.coalesce(F.col("death_date") <= as_of, F.lit(False))
    return patients.where(
        non_blank("patient_id") & (F.col("birth_date") <= as_of) & ~is_deceased
    )


def _count_active_cases(
    population: DataFrame, conditions: DataFrame, as_of: date, group_keys: list[str]
) -> DataFrame:
    """Count patients with each condition active on ``as_of`` per group, as ``case_count``."""
    has_ended = F.coalesce(F.col("stop_date") <= as_of, F.lit(False))
    has_started = F.col("start_date") <= as_of
    active_conditions = conditions.where(
        non_blank("condition_code") & has_started & ~has_ended
    )
    cases = skew_join(
        active_conditions.select("patient_id", "condition_code").distinct(),
        population,
        ["patient_id"],
    )
    return cases.groupBy(*group_keys, "condition_code").agg(
        F.count("*").alias("case_count")
    )


def _get_first_onsets(conditions: DataFrame) -> DataFrame:
    valid_conditions = conditions.where(non_blank("patient_id", "condition_code"))
    onsets = valid_conditions.groupBy("patient_id", "condition_code").agg(
        F.min("start_date").alias("onset")
    )
    return onsets.where("onset IS NOT NULL")


def _build_diagnosis_baskets(conditions: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct (patient, code) pairs as (basket, item) rows, and the number of baskets."""
    valid_conditions = conditions.where(non_blank("patient_id", "condition_code"))
    baskets = materialize(
        valid_conditions.selectExpr(
            "patient_id basket", "condition_code item"
        ).distinct()
    )
    return baskets, baskets.select("basket").distinct().count()
