"""Streaming conversion of landing files. No ledger is used, so late batches are included."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, ENTITY_NAMES, parse_entity_names
from chartlake.ingest.conversion import REPORT_SCHEMA, convert_files
from chartlake.ingest.discovery import batch_files
from chartlake.session import limit_listing_parallelism
from chartlake.sources.files import list_files
from chartlake.sources.folders import HadoopFolder
from chartlake.sources.literals import empty_table
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.streaming.runner import UNLIMITED_FILE_AGE, run_available_now
from chartlake.workspace import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Feeds named "." and ".." are stored escaped; only a directory listing recovers their real names.
_ESCAPED_FEED = r"\A(%2E){1,2}/"


def convert_arriving_files(
    landing_dir: str,
    raw: RawTables,
    root: str,
    expected_entities: str | Iterable[str] = ENTITY_NAMES,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Convert unprocessed batch files and return the cumulative conversion report.

    An empty ``expected_entities`` selects all entities. The stream only discovers new files. Their
    content is read by ``convert_files``, which is idempotent when a micro-batch is replayed after a
    restart. The file source skips empty and hidden files, so a final directory listing picks those
    up.
    """
    spark = raw.spark
    entity_names = parse_entity_names(expected_entities)
    conversion_log = StoredTable(spark, f"{root}/converted_files", key=["path"])

    def convert_and_log(new_files: DataFrame) -> None:
        conversion_log.merge(convert_files(new_files, landing_dir, raw))

    def read_report() -> DataFrame:
        return (
            conversion_log.read()
            if conversion_log.exists()
            else empty_table(spark, REPORT_SCHEMA)
        )

    with limit_listing_parallelism(spark):
        files = batch_files(
            _read_file_stream(spark, landing_dir, files_per_increment), entity_names
        )
        writer = files.writeStream.foreachBatch(
            lambda batch_df, _: convert_and_log(batch_df)
        )
        run_available_now(spark, writer, f"{root}/progress")

    listed_files = batch_files(list_files(spark, landing_dir), entity_names)
    unprocessed_files = materialize(
        listed_files.join(read_report(), "path", "left_anti")
    )
    if not unprocessed_files.isEmpty():
        convert_and_log(unprocessed_files)
    return read_report()


def summarize_conversions(report: DataFrame) -> DataFrame:
    """Count converted files and rows by entity and batch timestamp."""
    return (
        report.where("status = 'converted'")
        .groupBy("entity", BATCH_COLUMN)
        .agg(F.count("*").alias("file_count"), F.sum("row_count").alias("row_count"))
    )


def _read_file_stream(
    spark: SparkSession, source_dir: str, files_per_increment: int | None
) -> DataFrame:
    """Stream the relative ``path`` and the ``size`` of each file under ``source_dir``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    prefix = f"{HadoopFolder(spark, source_dir).path}/"
    files = reader.load(source_dir).selectExpr(
        f"substr(path, {len(prefix) + 1}) path", "length size"
    )
    return files.where(~F.col("path").rlike(_ESCAPED_FEED))
