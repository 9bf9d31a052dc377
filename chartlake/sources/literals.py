"""Small DataFrames built from literal values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, it needs no Python worker."""
    array = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(array))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Build an empty DataFrame that the optimizer prunes from query plans."""
    return literal_table(spark, [], schema).limit(0)
