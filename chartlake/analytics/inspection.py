"""Data profiling, preview and sampling helpers for warehouse operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN
from chartlake.functions.text import non_blank
from chartlake.operators.joins import skew_join
from chartlake.operators.ranking import sample_per_group


def get_date_range(encounters: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest start dates and the encounter count."""
    return encounters.agg(
        F.min("start_date").alias("min_start_date"),
        F.max("start_date").alias("max_start_date"),
        F.count("*").alias("encounter_count"),
    )


def preview_patients(staged_patients: DataFrame, limit: int) -> DataFrame:
    """Return the first staged patient rows by ID, breaking ties on the other selected columns."""
    columns = ["patient_id", BATCH_COLUMN, "first_name", "last_name", "birth_date"]
    return staged_patients.select(*columns).orderBy(*columns).limit(limit)


def most_frequent_value(df: DataFrame, column: str) -> Column:
    """Return the most frequent non-blank value as a scalar subquery; ties go to the smallest."""
    counts = df.where(non_blank(column)).groupBy(column).count()
    return counts.orderBy(F.desc("count"), column).limit(1).select(column).scalar()


def sample_by_class(
    encounters: DataFrame, rows_per_class: int, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of each encounter class, with its ``class_size``."""
    class_sizes = encounters.groupBy("encounter_class").agg(
        F.count("*").alias("class_size")
    )
    sample = sample_per_group(
        encounters, ["encounter_class"], "encounter_id", rows_per_class, seed
    )
    return skew_join(sample, class_sizes, ["encounter_class"], nulls_match=True)
