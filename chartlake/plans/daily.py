"""The daily pipeline, from fetched archives to refreshed and validated marts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from chartlake.concurrency import run_concurrently
from chartlake.entities import ENTITY_NAMES, parse_entity_names
from chartlake.ingest.conversion import convert_new_batches
from chartlake.ingest.landing import land_archives
from chartlake.ingest.ledger import Ledger
from chartlake.plans.warehouse import Warehouse
from chartlake.quality.checks import CheckResults
from chartlake.sources.raw import RawTables


@dataclass(frozen=True)
class DailyRun:
    """The refreshed warehouse and the status of each archive member, file and quality check."""

    warehouse: Warehouse
    members: DataFrame
    files: DataFrame
    checks: CheckResults


def run_daily(
    archives: DataFrame,
    root: str,
    expected_entities: str | Iterable[str] = ENTITY_NAMES,
) -> DailyRun:
    """Land ``archives``, convert the new batches, refresh every model and run the quality checks.

    ``root`` contains ``landing``, ``landed_members``, ``raw``, ``ledger`` and ``warehouse``.
    Archives and batches seen by earlier runs are skipped. Failed archives, files and checks do not
    abort the run; they are logged and recorded in ``landed_members``, the raw tables' findings and
    the warehouse's ``check_results``. Every stage is idempotent, so an interrupted run can be
    completed by rerunning it.
    """
    spark = archives.sparkSession
    entity_names = parse_entity_names(expected_entities)
    landing_dir = f"{root}/landing"
    raw = RawTables(spark, f"{root}/raw")
    members = land_archives(
        archives, landing_dir, entity_names, f"{root}/landed_members"
    )
    files = convert_new_batches(
        landing_dir, raw, Ledger(spark, f"{root}/ledger"), entity_names
    )
    warehouse = Warehouse(raw, f"{root}/warehouse")
    results = run_concurrently(
        spark,
        partial(warehouse.table("converted_files").replace, files),
        warehouse.refresh,
    )
    return DailyRun(warehouse, members, *results)
