"""Cost reports: payer coverage, cost concentration and claim cost percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.parsing import NUMBER_TYPE
from chartlake.functions.text import non_blank
from chartlake.operators.joins import skew_join
from chartlake.operators.ranking import compute_value_ranks

COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 2000


def payer_coverage(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Aggregate coverage of encounter and medication costs by payer and year."""

    def select_claims(df: DataFrame, entity: str, cost_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{entity}' AS entity",
            "payer_id",
            "year(start_date) AS claim_year",
            f"{cost_column} AS cost",
            "payer_coverage",
        ).where(
            "claim_year IS NOT NULL AND cost IS NOT NULL AND payer_coverage IS NOT NULL"
        )

    return (
        select_claims(encounters, "encounters", "total_claim_cost")
        .union(select_claims(medications, "medications", "total_cost"))
        .groupBy("entity", "payer_id", "claim_year")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("cost").alias("total_cost"),
            F.sum("payer_coverage").alias("covered_cost"),
            _safe_ratio(F.sum("payer_coverage"), F.sum("cost")).alias("covered_share"),
            F.count_if(F.col("payer_coverage") == 0).alias("uncovered_count"),
        )
    )


def compute_cost_concentration(encounters: DataFrame) -> DataFrame:
    """Bucket patients into percentiles by descending cost and compute the cumulative cost share.

    Patients tied on cost share a rank range, which is then split at percentile boundaries.
    """
    patient_costs = (
        encounters.where(non_blank("patient_id"))
        .groupBy("patient_id")
        .agg(F.sum("total_claim_cost").alias("cost"))
        .where("cost IS NOT NULL")
    )
    first_bucket, last_bucket = (
        f"int((100 * {bound}_rank - 1) div group_size + 1)"
        for bound in ("first", "last")
    )
    overlap_sql = (
        "least(last_rank, cost_percentile * group_size div 100)"
        " - greatest(first_rank - 1, (cost_percentile - 1) * group_size div 100)"
    )
    # Spark would reduce cost * patients to six decimal places. Multiplying the integer and
    # fractional parts separately keeps the result exact.
    integer_sql, fraction_sql = (
        f"CAST({part} * patients AS {NUMBER_TYPE})"
        for part in ("CAST(cost - cost % 1 AS decimal(29,0))", "(cost % 1)")
    )
    percentiles = (
        compute_value_ranks(patient_costs, [], "cost", descending=True)
        .selectExpr(
            "*", f"explode(sequence({first_bucket}, {last_bucket})) AS cost_percentile"
        )
        .withColumn("patients", F.expr(overlap_sql))
        .where("patients > 0")
        .selectExpr(
            "*",
            f"stack(2, patients, {integer_sql}, 0L, {fraction_sql}) AS (counted, amount)",
        )
        .groupBy("cost_percentile")
        .agg(
            F.sum("counted").alias("patient_count"),
            F.sum("amount").alias("total_cost"),
            F.min("cost").alias("min_cost"),
        )
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    cumulative_window = Window.orderBy("cost_percentile")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cost = F.sum("total_cost")
    cumulative_share = _safe_ratio(
        total_cost.over(cumulative_window), total_cost.over(global_window)
    )
    return percentiles.withColumn("cumulative_share", cumulative_share)


def estimate_cost_percentiles(encounters: DataFrame) -> DataFrame:
    """Estimate cost percentiles per encounter class and year. Each estimate is an observed cost.

    The quantile sketch stores doubles, which preserve up to 15 significant digits. Estimates that
    lose precision are restored by joining back to the few higher-precision costs.
    """
    group_keys = ["encounter_class", "encounter_year"]
    claims = encounters.selectExpr(
        "encounter_class",
        "year(start_date) AS encounter_year",
        "total_claim_cost AS cost",
        "double(total_claim_cost) AS estimate",
    ).where("encounter_year IS NOT NULL AND cost IS NOT NULL")
    approx_percentiles = F.percentile_approx(
        "estimate", list(COST_QUANTILES.values()), _RANK_ACCURACY
    )
    estimates = (
        claims.groupBy(*group_keys)
        .agg(F.count("*").alias("claim_count"), approx_percentiles.alias("estimates"))
        .selectExpr(
            *group_keys, "claim_count", "posexplode(estimates) AS (position, estimate)"
        )
    )
    high_precision_costs = (
        claims.where(f"NOT try_cast(estimate AS {NUMBER_TYPE}) <=> cost")
        .groupBy(*group_keys, "estimate")
        .agg(F.min("cost").alias("cost"))
    )
    cost = F.coalesce("cost", F.col("estimate").try_cast(NUMBER_TYPE))
    percentile_columns = (
        F.min(F.when(F.col("position") == position, cost)).alias(name)
        for position, name in enumerate(COST_QUANTILES)
    )
    joined = skew_join(
        estimates,
        high_precision_costs,
        [*group_keys, "estimate"],
        "left",
        nulls_match=True,
    )
    return joined.groupBy(*group_keys, "claim_count").agg(*percentile_columns)


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts, returning null if the denominator is 0.

    Uses doubles because decimal division would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
