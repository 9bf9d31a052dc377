"""Helpers for generating synthetic wide tables and measuring shuffle size."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_STAGE = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+).*\n(.*)"
)
_UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


def make_wide_rows(
    spark: SparkSession, start: int, end: int, version: int = 1
) -> DataFrame:
    """Generate rows of about 1 KB with keys in [start, end), replacing key 0 with null."""
    return spark.range(start, end, numPartitions=2).selectExpr(
        "nullif(string(id), '0') AS k",
        f"{version} AS version",
        "repeat(md5(string(id)), 32) AS v",
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan tree."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue().split("\n\n")[0].split("== Initial Plan ==")[0]


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    stages = _STAGE.findall(get_final_plan(df))
    return sum(
        float(size) * _UNITS[unit]
        for size, unit, child in stages
        if "Reused" not in child
    )
