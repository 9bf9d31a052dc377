"""Convert landed CSV batches into the string-typed raw tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently, run_concurrently
from chartlake.entities import (
    BATCH_COLUMN,
    ENTITY_NAMES,
    Entity,
    parse_entity_names,
    make_raw_entity,
)
from chartlake.findings import FindingsStore
from chartlake.ingest.discovery import batch_files, missing_entities
from chartlake.ingest.ledger import Ledger, with_batch_state
from chartlake.session import limit_listing_parallelism
from chartlake.sources import csv_files
from chartlake.sources.files import list_files
from chartlake.sources.raw import SOURCE, RawTables, stored_name
from chartlake.workspace import materialize_to_parquet

REPORT_SCHEMA = (
    f"path string, feed string, {BATCH_COLUMN} timestamp, entity string, status string, row_count long,"
    " problem string"
)
UNREADABLE_FILES = "unreadable files"
INCOMPLETE_BATCHES = "batches that lack entities"

_REPORT_COLUMNS = (
    "path",
    "feed",
    BATCH_COLUMN,
    "entity",
    "status",
    "row_count",
    "problem",
)


def read_landed(
    spark: SparkSession,
    landing_dir: str,
    entity: Entity,
    findings: FindingsStore | None = None,
) -> DataFrame:
    """Read an entity's readable files as strings, with each record's path and batch timestamp."""
    files = batch_files(list_files(spark, landing_dir)).where(
        F.col("entity") == entity.name
    )
    inspected = _inspect_files(files, landing_dir)
    _report_unreadable(inspected, findings or FindingsStore.temporary(spark))
    with limit_listing_parallelism(spark):
        return csv_files.read_records(
            inspected, entity.columns, keep=["path", BATCH_COLUMN]
        )


def convert_new_batches(
    landing_dir: str,
    raw: RawTables,
    ledger: Ledger,
    expected: str | Iterable[str] = ENTITY_NAMES,
    include_late: bool = False,
) -> DataFrame:
    """Convert batches newer than their feed's high-water mark and record them in the ledger.

    An empty ``expected`` accepts every entity. With ``include_late``, late-arriving batches are
    also converted. Returns the ``convert_files`` report plus ``batch_recorded``: a batch is
    recorded if at least one of its files converts. Batches missing an expected entity are reported
    to ``raw.findings``.

    The ledger is written last, so an interrupted run is safe to retry.
    """
    entity_names = parse_entity_names(expected)
    pending_states = ["new", "passed_over"] if include_late else ["new"]
    landed_files = batch_files(list_files(raw.spark, landing_dir), entity_names)
    pending_files = with_batch_state(landed_files, ledger.entries()).where(
        F.col("state").isin(pending_states)
    )
    inspected = _inspect_files(pending_files, landing_dir)

    batches = inspected.groupBy("feed", BATCH_COLUMN).agg(
        F.bool_or(F.col("status") == "converted").alias("batch_recorded"),
        missing_entities(entity_names),
    )
    incomplete_batches = batches.where("missing_entities != ''").drop("batch_recorded")
    run_concurrently(
        raw.spark,
        partial(_convert_inspected_files, inspected, raw),
        partial(raw.findings.report, INCOMPLETE_BATCHES, incomplete_batches),
    )
    ledger.record(batches.where("batch_recorded"), datetime.now(UTC))
    return inspected.join(batches, ["feed", BATCH_COLUMN]).select(
        *_REPORT_COLUMNS, "batch_recorded"
    )


def convert_files(files: DataFrame, landing_dir: str, raw: RawTables) -> DataFrame:
    """Append classified batch files to the raw tables and return a per-file status report.

    The status is ``converted`` (all columns preserved), ``unexpected`` or ``failed`` (with the
    error in ``problem``). Failed files write nothing, do not block other files, and are reported
    as findings. Each record stores its source file, so conversion is idempotent.
    """
    inspected = _inspect_files(files, landing_dir)
    _convert_inspected_files(inspected, raw)
    return inspected.select(*_REPORT_COLUMNS)


def _convert_inspected_files(inspected: DataFrame, raw: RawTables) -> None:
    non_empty_files = inspected.where("status = 'converted' AND row_count > 0")
    column_names = non_empty_files.select("entity", F.explode("header").alias("name"))
    table_schemas = column_names.groupBy("entity").agg(
        F.sort_array(F.collect_set("name")).alias("columns")
    )

    def append_all() -> None:
        with limit_listing_parallelism(raw.spark):
            map_concurrently(
                raw.spark,
                partial(_append_new_files, non_empty_files, raw),
                table_schemas.collect(),
            )

    report_unreadable = partial(_report_unreadable, inspected, raw.findings)
    run_concurrently(raw.spark, append_all, report_unreadable, raw.create)


def _append_new_files(inspected: DataFrame, raw: RawTables, table: Row) -> None:
    """Append an entity's files to its raw table, skipping those already loaded."""
    entity = make_raw_entity(table.entity, table.columns)
    files = inspected.where(F.col("entity") == entity.name).withColumn(
        SOURCE, F.col("path")
    )
    records = csv_files.read_records(
        raw.not_yet_in(entity, files), entity.columns, [SOURCE, BATCH_COLUMN]
    )
    raw.append(
        entity, records.toDF(SOURCE, BATCH_COLUMN, *map(stored_name, entity.columns))
    )


def _inspect_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Inspect classified files once and materialize the result, so later steps share a snapshot."""
    is_accepted = F.col("verdict") == "accepted"
    file_metadata = files.select(
        "path", "feed", BATCH_COLUMN, "entity", "verdict", "size"
    )
    status = (
        F.when(~is_accepted, "unexpected")
        .when(F.isnull("problem"), "converted")
        .otherwise("failed")
    )
    inspected = csv_files.inspect_files(file_metadata, landing_dir, only_if=is_accepted)
    return materialize_to_parquet(inspected.withColumn("status", status))


def _report_unreadable(inspected: DataFrame, findings: FindingsStore) -> None:
    failed_files = inspected.where("status = 'failed'")
    findings.report(UNREADABLE_FILES, failed_files.select("path", "problem"))
