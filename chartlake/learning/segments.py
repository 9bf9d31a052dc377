"""Segment patients by care utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import non_blank
from chartlake.workspace import materialize

ACUTE_CLASSES = ("Emergency", "Inpatient")
UTILIZATION_METRICS = (
    "encounter_count",
    "acute_count",
    "claim_cost",
    "condition_count",
)


def compute_utilization(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute ``UTILIZATION_METRICS`` for each patient with at least one encounter."""
    encounter_metrics = (
        encounters.where(non_blank("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_if(F.col("encounter_class").isin(*ACUTE_CLASSES)).alias(
                "acute_count"
            ),
            F.expr("sum(greatest(total_claim_cost, 0))").alias("claim_cost"),
        )
    )
    condition_counts = (
        conditions.where(non_blank("condition_code"))
        .groupBy("patient_id")
        .agg(F.count_distinct("condition_code").alias("condition_count"))
    )
    return encounter_metrics.join(condition_counts, "patient_id", "left").fillna(
        {"condition_count": 0}
    )


def with_segments(
    utilization: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each patient's ``segment`` using k-means on log-transformed, standardized metrics."""
    utilization = materialize(utilization)
    log_metrics = [F.log1p(metric) for metric in UTILIZATION_METRICS]
    stats = utilization.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_metrics)
    ).first()
    z_scores = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_metrics, stats)
        if stddev
    ]
    if not z_scores:
        return utilization.withColumn("segment", F.lit(0))
    points = utilization.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(points).transform(points).drop("features")
