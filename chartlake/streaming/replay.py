"""Helpers for replaying a table's history through a streaming job, for backfills or testing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, Entity
from chartlake.streaming.runner import read_raw_stream
from chartlake.workspace import COMPACT_CODEC

INCREMENTS = 3


def replay_unordered(
    df: DataFrame, entity: Entity, staging_dir: str, num_micro_batches: int = INCREMENTS
) -> DataFrame:
    """Write raw rows to files in ``staging_dir`` and stream them back, ignoring batch order."""
    spark = df.sparkSession
    rows_per_file = math.ceil(
        df.count() / (num_micro_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_dir, compression=COMPACT_CODEC
    )
    staged_df = spark.read.schema(entity.schema).parquet(staging_dir)
    num_files = staged_df.select("_metadata.file_name").distinct().count()
    return read_raw_stream(
        spark, staging_dir, entity, math.ceil(num_files / num_micro_batches)
    )


def split_into_periods(df: DataFrame, num_periods: int = INCREMENTS) -> list[DataFrame]:
    """Split raw rows into equal-length periods by batch timestamp, oldest first."""
    batch_micros = F.unix_micros(BATCH_COLUMN)
    first, last = (
        bound or 0 for bound in df.agg(F.min(batch_micros), F.max(batch_micros)).first()
    )
    boundary_micros = [
        first + (last + 1 - first) * n // num_periods for n in range(num_periods + 1)
    ]
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in boundary_micros]
    return [
        df.where((F.col(BATCH_COLUMN) >= start) & (F.col(BATCH_COLUMN) < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
