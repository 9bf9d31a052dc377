"""Append-only tables partitioned by time period."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.joins import skew_join
from chartlake.sources.folders import HadoopFolder

PERIOD = timedelta(weeks=5)

_PARTITION_COLUMN = "period"


def period_index(time_column: str) -> Column:
    """Return the index of the period that contains the timestamp."""
    return F.floor(F.unix_seconds(time_column) / PERIOD.total_seconds()).cast("int")


def collect_periods(df: DataFrame, time_column: str) -> set[int]:
    """Collect the distinct periods in ``df``. The result size is bounded by the date range."""
    return {row[0] for row in df.select(period_index(time_column)).distinct().collect()}


def with_adjacent_periods(periods: Collection[int]) -> set[int]:
    """Return ``periods`` and their neighbors, covering all timestamps within one ``PERIOD``."""
    return {period + offset for period in periods for offset in (-1, 0, 1)}


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table of distinct rows, partitioned by the period of the ``time`` column.

    Appends skip existing rows, so they are idempotent and safe to retry after a failure.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time: str

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given ``periods`` using partition pruning."""
        HadoopFolder(self.spark, self.path).create()
        schema = StructType(list(self.schema)).add(_PARTITION_COLUMN, "integer")
        df = self.spark.read.schema(schema).parquet(self.path)
        if periods is not None:
            df = df.where(
                F.expr(
                    f"{_PARTITION_COLUMN} IN ({', '.join(map(str, periods)) or 'NULL'})"
                )
            )
        return df.drop(_PARTITION_COLUMN)

    def add(self, df: DataFrame, periods: Collection[int]) -> None:
        """Append the rows that are not already in the table, using null-safe equality.

        The input rows must be distinct and fall within ``periods``.
        """
        new_rows = skew_join(
            df, self.read(periods), df.columns, "left_anti", nulls_match=True
        )
        rebalanced = new_rows.withColumn(
            _PARTITION_COLUMN, period_index(self.time)
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced.write.parquet(
            self.path, mode="append", partitionBy=_PARTITION_COLUMN
        )
