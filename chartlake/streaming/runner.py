"""Helpers for reading file streams and running them with the ``availableNow`` trigger."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartlake.entities import Entity
from chartlake.operators.partitioning import get_task_count
from chartlake.session import default_settings
from chartlake.sources.literals import empty_table

# By default, the file source ignores files over a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "365000d"

# Applied unless already set on the session. A streaming query copies the config when it starts.
_STREAM_DEFAULTS = {
    # RocksDB keeps state off-heap, so state can grow beyond available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def read_raw_stream(
    spark: SparkSession,
    path: str,
    entity: Entity,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream a raw table's Parquet files, oldest first, with no file age limit."""
    reader = spark.readStream.schema(entity.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(path)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Resume from ``checkpoint_dir``, process all available data, then stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    # State partitions are never coalesced, so match the cluster instead of using the default 200.
    defaults = _STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_task_count(spark))
    }
    with _start_lock, default_settings(spark, defaults):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark`` so it uses that session's config instead of the stream's.

    The stream's session has few shuffle partitions and, for stateful queries, no adaptive query
    execution. This works because a union inherits the session of its left operand.
    """
    return empty_table(spark, batch_df.schema.toDDL()).union(batch_df)


def append_to_table(stream: DataFrame, root: str) -> DataFrame:
    """Append a stream exactly once to the Parquet table ``root/table``, and return the table."""
    spark, path = stream.sparkSession, f"{root}/table"
    run_available_now(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        f"{root}/progress",
    )
    return spark.read.schema(stream.schema).parquet(path)
