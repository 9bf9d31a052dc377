"""Skew-tolerant lookback and lookahead over the ordered rows of each key.

A window partitioned by the key would sort all rows of a hot key in one task. These operators use
aggregations and range buckets instead, and salt a hot key's rows by hashing their contents. Rows
with the same key and timestamp should therefore include an id column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import utc_date
from chartlake.operators.joins import salted_lookup

Aggregate = Callable[[str], Column]


def with_preceding_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    sort_key: Column,
    bucket_expr: Column,
    **agg_specs: tuple[Aggregate, str],
) -> DataFrame:
    """Add an aggregate over the key's preceding rows for each ``name=(aggregate, column)``.

    ``sort_key`` must be unique within a key, ``bucket_expr`` must be non-decreasing in that order,
    and the aggregates must accept their own results as input, as ``sum``, ``min`` and ``max`` do.
    Each bucket is scanned independently, starting from a carry row that aggregates all earlier
    buckets. Only the carry rows, one per bucket, are windowed across the whole key. If ``key`` is
    empty, they are all processed in a single task.
    """
    bucketed = rows.withColumns(
        {"_slice": bucket_expr, "_order": sort_key, "_is_row": F.lit(True)}
        | {name: F.col(column) for name, (_, column) in agg_specs.items()}
    )

    def aggregate_preceding(
        df: DataFrame, partition_by: Sequence[str], *order_by: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: aggregate(name).over(window)
                for name, (aggregate, _) in agg_specs.items()
            }
        )

    bucket_aggs = bucketed.groupBy(*key, "_slice").agg(
        *(aggregate(name).alias(name) for name, (aggregate, _) in agg_specs.items())
    )
    carry_rows = aggregate_preceding(bucket_aggs, key, "_slice").withColumn(
        "_is_row", F.lit(False)
    )
    combined = bucketed.unionByName(carry_rows, allowMissingColumns=True)
    aggregated = aggregate_preceding(combined, [*key, "_slice"], "_is_row", "_order")
    return aggregated.where("_is_row").drop("_slice", "_order", "_is_row")


def with_earliest_time(
    rows: DataFrame,
    key: Sequence[str],
    time_col: str,
    output_col: str,
    projection: DataFrame | None = None,
) -> DataFrame:
    """Add the key's earliest timestamp if strictly before the row's own. Null keys never match.

    ``projection`` is an optional, cheaper source of the same rows, with only their key, timestamp
    and identifying columns.
    """
    projection = rows if projection is None else projection
    earliest = projection.groupBy(*key).agg(F.min(time_col).alias(output_col))
    joined = salted_lookup(
        rows, earliest, key, "left", projection.columns, projection, grouped=True
    )
    return joined.withColumn(
        output_col, F.when(F.col(output_col) < F.col(time_col), F.col(output_col))
    )


def with_earliest_row(
    rows: DataFrame,
    key: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Like ``with_earliest_time``, but add a struct of the time and tie-breaking ``columns``."""
    earliest = rows.groupBy(*key).agg(
        F.min(F.struct(time_col, *columns)).alias(output_col)
    )
    joined = salted_lookup(rows, earliest, key, "left", spread_by=[time_col, *columns])
    return joined.withColumn(
        output_col,
        F.when(F.col(output_col)[time_col] < F.col(time_col), F.col(output_col)),
    )


def with_previous_time(
    rows: DataFrame, key: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the key's latest timestamp strictly before the row's own. Null keys never match."""
    times = rows.select(*key, time_col).distinct()
    previous = with_preceding_aggregates(
        times,
        key,
        F.col(time_col),
        utc_date(time_col),
        **{output_col: (F.max, time_col)},
    )
    lookup = previous.where(F.col(output_col).isNotNull())
    return salted_lookup(rows, lookup, [*key, time_col], "left", spread_by=rows.columns)


def with_event_within(
    rows: DataFrame,
    key: Sequence[str],
    origin_col: str,
    event_col: str,
    horizon: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows whose key has an ``event_col`` time within ``horizon`` after their ``origin_col``.

    A negative horizon looks backwards. Equal timestamps do not match.

    Timestamps are bucketed into periods as long as the horizon. Only the last event in the row's
    period and the first event in the next need checking, so the lookup holds just two values per
    key and period.
    """
    period_micros = abs(horizon) // timedelta(microseconds=1)
    direction = 1 if horizon > timedelta(0) else -1
    period = F.expr(f"(_at - pmod(_at, {period_micros})) div {period_micros}")

    events = rows.select(*key, (F.unix_micros(event_col) * direction).alias("_at"))
    bounds = (
        events.withColumn("_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*key, (period - F.col("_ahead")).alias("_period"))
        .agg(
            F.expr("max(_at) FILTER (WHERE _ahead = 0)").alias("_last_here"),
            F.expr("min(_at) FILTER (WHERE _ahead = 1)").alias("_first_ahead"),
        )
    )
    bucketed = rows.withColumn("_at", F.unix_micros(origin_col) * direction).withColumn(
        "_period", period
    )
    has_event = F.expr(
        f"coalesce(_last_here > _at OR _first_ahead <= _at + {period_micros}, false)"
    )
    joined = salted_lookup(
        bucketed, bounds, [*key, "_period"], "left", spread_by=rows.columns
    )
    return joined.select(*rows.columns, has_event.alias(output_col))
