"""Sweep-line operators for date intervals that include both endpoints.

Intervals are first aggregated to one row per key and boundary date. Window partition size is
therefore bounded by the number of distinct dates, however many intervals a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_into_disjoint_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    start_column: str = "first_day",
    end_column: str = "last_day",
) -> DataFrame:
    """Split each key's intervals into non-overlapping segments at every interval boundary.

    Each segment runs from ``first_day`` to ``last_day`` and is covered by ``depth`` intervals. Of
    these, ``opened`` start on its first day and ``closed`` end on its last.
    """
    boundaries = intervals.select(
        *key,
        F.expr(
            f"stack(2, `{start_column}`, 1, 0, date_add(`{end_column}`, 1), 0, 1) AS (first_day, up, down)"
        ),
    )
    boundary_counts = boundaries.groupBy(*key, "first_day").agg(
        F.sum("up").alias("opened"), F.sum("down").alias("down")
    )
    date_window = Window.partitionBy(*key).orderBy("first_day")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return boundary_counts.select(
        *key,
        "first_day",
        F.date_sub(F.lead("first_day").over(date_window), 1).alias("last_day"),
        F.sum(F.expr("opened - down")).over(cumulative_window).alias("depth"),
        "opened",
        F.lead("down").over(date_window).alias("closed"),
    ).where("depth > 0")


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], max_gap_days: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap or have a gap of at most ``max_gap_days`` days.

    Input and output intervals both run from ``first_day`` to ``last_day``. Each merged interval
    also has its ``interval_count`` and its number of ``covered_days``.
    """
    date_window = Window.partitionBy(*key).orderBy("first_day")
    gap_days = F.datediff("first_day", F.lag("last_day").over(date_window)) - 1
    segments = (
        split_into_disjoint_intervals(intervals, key)
        .withColumn("_breaks", gap_days > max_gap_days)
        .withColumn("_run", F.count_if("_breaks").over(date_window))
    )
    return (
        segments.groupBy(*key, "_run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("opened").alias("interval_count"),
            F.sum(F.datediff("last_day", "first_day") + 1).alias("covered_days"),
        )
        .drop("_run")
    )
