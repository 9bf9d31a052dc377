"""Partitioning for stages whose cost is not proportional to their input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows by ``columns`` across all cores.

    Use this for rows that are small but expensive to process, which adaptive query execution would
    otherwise coalesce into a few partitions based on their size.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *columns)
