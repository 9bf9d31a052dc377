"""Run the jobs of a medical-record warehouse. Each command is safe to rerun."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartlake.catalog import discover_queries
from chartlake.entities import ENTITY_NAMES
from chartlake.ingest.bundles import ingest_bundles, read_bundles
from chartlake.ingest.conversion import convert_new_batches
from chartlake.ingest.landing import land_archives
from chartlake.ingest.ledger import Ledger
from chartlake.models.records import Records
from chartlake.plans.daily import run_daily
from chartlake.plans.dictionary import publish_dictionary
from chartlake.plans.erasure import erase_patients
from chartlake.plans.research import export_extract
from chartlake.plans.upkeep import repair_warehouse
from chartlake.plans.warehouse import Warehouse
from chartlake.quality.checks import CheckResults, ChecksFailed
from chartlake.quality.suites import WAREHOUSE_SUITE
from chartlake.session import build_session
from chartlake.sources.deliveries import ARCHIVE_SCHEMA
from chartlake.sources.raw import RawTables
from chartlake.streaming.jobs import JOBS
from chartlake.streaming.landing import convert_arriving_files

_OPTIONS = {
    "archives": {"help": "Parquet table of fetched ZIP archives"},
    "bundles": {"help": "folder of FHIR bundles in JSON"},
    "landing": {"help": "landing folder, laid out as feed/batch stamp/file"},
    "raw": {"help": "folder of the raw tables"},
    "ledger": {"help": "folder of the ledger of converted batches"},
    "progress": {
        "help": "folder in which the stream keeps its progress and its tables"
    },
    "job": {"choices": list(JOBS)},
    "warehouse": {"help": "folder of the stored models"},
    "root": {"help": "folder that holds landing, raw, ledger and warehouse"},
    "destination": {"help": "folder of the released tables"},
    "ids_file": {"help": "text file with one patient id per line"},
    "successor": {
        "help": "new folder for the raw tables and the warehouse without them"
    },
    "secret_file": {
        "type": Path,
        "help": "file with the secret from which tokens are derived",
    },
    "-k": {
        "type": int,
        "default": 5,
        "help": "patients who must share a profile to show it",
    },
    "statement": {"help": "a Spark SQL statement"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of the tables that the query reads"},
    "--entities": {
        "default": ENTITY_NAMES,
        "help": "expected entities, separated by commas",
    },
    "--log": {
        "help": "folder of the report by which landed archives are not opened again"
    },
    "--include-late": {
        "action": "store_true",
        "help": "also convert passed-over batches",
    },
    "--batch": {
        "type": datetime.fromisoformat,
        "help": "batch time, as 2024-07-01T02:00:00Z",
    },
    "--one-per-file": {
        "action": "store_true",
        "help": "a file is one bundle, not one per line",
    },
    "--full": {"action": "store_true", "help": "rebuild from all batches"},
    "--strict": {"action": "store_true", "help": "exit with 1 if a data check fails"},
    "--output": {
        "help": "write the rows to this new Parquet folder instead of showing some"
    },
}


def daily(spark: SparkSession, args: Namespace) -> None:
    """Land archives, convert new batches, refresh the models and run data quality checks."""
    result = run_daily(_read_archives(spark, args), args.root, args.entities)
    _show_status_counts(result.members)
    _show_status_counts(result.files)
    _handle_check_results(result.checks, args.strict)


def land(spark: SparkSession, args: Namespace) -> None:
    """Unpack archives into the landing folder."""
    _show_status_counts(
        land_archives(
            _read_archives(spark, args), args.landing, args.entities, args.log
        )
    )


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert new landed batches, as tracked by the ledger. Use --entities '' for any entity."""
    raw_tables = RawTables(spark, args.raw)
    ledger = Ledger(spark, args.ledger)
    _show_status_counts(
        convert_new_batches(
            args.landing, raw_tables, ledger, args.entities, args.include_late
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Convert unprocessed landing files with Structured Streaming."""
    raw_tables = RawTables(spark, args.raw)
    _show_status_counts(
        convert_arriving_files(args.landing, raw_tables, args.progress, args.entities)
    )


def fhir(spark: SparkSession, args: Namespace) -> None:
    """Flatten FHIR bundles into the raw tables."""
    bundles = read_bundles(spark, args.bundles, args.one_per_file, args.batch)
    ingest_bundles(bundles, RawTables(spark, args.raw))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the models from the raw tables and run data quality checks."""
    _handle_check_results(_open_warehouse(spark, args).refresh(args.full), args.strict)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill late batches and restate rows affected by late or corrected patient records."""
    for entity, repairs in repair_warehouse(_open_warehouse(spark, args)).items():
        print(f"{entity}: {repairs.count()} repaired")


def check(spark: SparkSession, args: Namespace) -> None:
    """Run all data quality checks and exit with status 1 if any fail."""
    _handle_check_results(
        _open_warehouse(spark, args).check(WAREHOUSE_SUITE), strict=True
    )


def document(spark: SparkSession, args: Namespace) -> None:
    """Publish the data dictionary and model lineage to the warehouse."""
    _write_or_show(publish_dictionary(_open_warehouse(spark, args)), args.output)


def release(spark: SparkSession, args: Namespace) -> None:
    """Export a pseudonymized research extract."""
    secret = args.secret_file.read_text().strip()
    export_extract(Records.at(spark, args.raw), args.destination, secret, args.k)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Write new raw tables and models without the given patients. Delete the originals manually."""
    patient_ids = spark.read.text(args.ids_file).toDF("patient_id")
    _write_or_show(
        erase_patients(RawTables(spark, args.raw), patient_ids, args.successor).audit,
        args.output,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on rows added to the raw tables since its last run."""
    JOBS[args.job](RawTables(spark, args.raw), args.progress)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the raw tables and the models."""
    warehouse = _open_warehouse(spark, args)
    warehouse.raw.register_views()
    warehouse.register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


_COMMANDS = {
    daily: ("archives", "root", "--entities", "--strict"),
    land: ("archives", "landing", "--entities", "--log"),
    convert: ("landing", "raw", "ledger", "--entities", "--include-late"),
    watch: ("landing", "raw", "progress", "--entities"),
    fhir: ("bundles", "raw", "--batch", "--one-per-file"),
    refresh: ("raw", "warehouse", "--full", "--strict"),
    repair: ("raw", "warehouse"),
    check: ("raw", "warehouse"),
    document: ("raw", "warehouse", "--output"),
    release: ("raw", "destination", "secret_file", "-k"),
    erase: ("raw", "ids_file", "successor", "--output"),
    stream: ("job", "raw", "progress"),
    sql: ("raw", "warehouse", "statement", "--output"),
    query: ("name", "data", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    parser = ArgumentParser(prog="chartlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.command(spark or build_session(args.master), args)
    except ChecksFailed:
        return 1
    return 0


def _read_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(args.archives)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(RawTables(spark, args.raw), args.warehouse)


def _show_status_counts(report: DataFrame) -> None:
    report.groupBy("status").count().orderBy("status").show()


def _handle_check_results(results: CheckResults, strict: bool) -> None:
    print(f"{len(results.failed)} checks failed")
    if strict:
        results.raise_if_failed()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
