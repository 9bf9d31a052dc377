"""Extract fetched archives into one flat directory per feed and batch."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import ENTITY_NAMES, parse_entity_names
from chartlake.findings import FindingsStore
from chartlake.functions.parsing import is_full_match
from chartlake.functions.paths import LANDING_PATH_PATTERN, entity_name, landing_path
from chartlake.operators.joins import skew_join
from chartlake.sources.archives import EMPTY_ARCHIVE, FAILED_ARCHIVE, unpack_members
from chartlake.sources.files import move_files, write_files
from chartlake.sources.folders import HadoopFolder
from chartlake.sources.stored import StoredTable
from chartlake.workspace import materialize, new_scratch_folder

_IDS_PER_BROADCAST = 2_000_000


def land_archives(
    archives: DataFrame,
    landing_dir: str,
    expected: str | Iterable[str] = ENTITY_NAMES,
    log_dir: str | None = None,
) -> DataFrame:
    """Extract the expected entities' files to ``<feed>/<batch timestamp>/<base name>``.

    Returns each archive member's status: ``landed``, ``skipped`` (unexpected entity) or
    ``overwritten`` (a later member has the same target path). Conflicts are resolved before any
    file is moved, so tasks never race for a path and reruns produce the same files. A ``failed``
    archive lands no files.

    The report is persisted in ``log_dir`` so processed archives are not reopened. It is written
    last, so an interrupted run is safe to retry.
    """
    spark = archives.sparkSession
    entity_names = parse_entity_names(expected)
    if not entity_names:
        raise ValueError("at least one expected entity is required")
    log_table = StoredTable(
        spark, log_dir or new_scratch_folder(spark, "landed_members")
    )
    previous_report = log_table.read() if log_table.exists() else None
    pending_archives = (
        archives
        if previous_report is None
        else _find_pending_archives(archives, previous_report, entity_names)
    )

    if pending_archives is not None:
        with HadoopFolder(spark, landing_dir).scratch() as staging_dir:
            members = materialize(
                _unpack_new_archives(
                    pending_archives,
                    archives,
                    entity_names,
                    f"{landing_dir}/{staging_dir}",
                )
            )
            report = materialize(_resolve_member_statuses(members, previous_report))
            staging_path = F.format_string(
                f"{staging_dir}/%d-%d", "archive_id", "member_number"
            )
            files_to_move = report.where("is_new AND status = 'landed'")
            move_files(files_to_move.select(staging_path, "target_path"), landing_dir)
        findings = FindingsStore(spark, f"{log_table.path}/findings")
        failed_archives = members.where(F.col("member_number") == FAILED_ARCHIVE)
        skipped_members = members.where(
            "member_name IS NOT NULL AND target_path IS NULL"
        )
        findings.report(
            "archives that cannot be unpacked",
            failed_archives.select("archive_id", "feed"),
        )
        findings.report(
            "skipped members", skipped_members.select("archive_id", "member_name")
        )
        log_table.replace(report.drop("is_new"))
    return log_table.read().where(F.col("member_number") != EMPTY_ARCHIVE)


def restore_landing_folder(files: DataFrame, landing_dir: str) -> None:
    """Restore a landing directory from a table of files (``path``, ``content``).

    Paths that do not match ``<feed>/<batch>/<name>`` belong to no batch and are skipped.
    """
    HadoopFolder(files.sparkSession, landing_dir).create()
    write_files(
        files.where(is_full_match(F.col("path"), LANDING_PATH_PATTERN)), landing_dir
    )


def _find_pending_archives(
    archives: DataFrame, earlier: DataFrame, names: Sequence[str]
) -> DataFrame | None:
    """Return archives that are new or have a skipped member that is now expected, otherwise None.

    The ID range filter is pushed down to the scan. IDs are broadcast in chunks of bounded size to
    avoid shuffling archive contents.
    """
    needs_backfill = F.expr("status = 'skipped'") & F.col("entity").isin(names)
    completed_archives = (
        earlier.groupBy("archive_id")
        .agg(F.count_if(needs_backfill).alias("n"))
        .where("n = 0")
    )
    pending_ids = materialize(
        archives.select("archive_id").join(
            completed_archives, "archive_id", "left_anti"
        )
    )
    pending_count, min_id, max_id = pending_ids.selectExpr(
        "count(*)", "min(archive_id)", "max(archive_id)"
    ).first()
    if not pending_count:
        return None
    archives_in_range = archives.where(F.col("archive_id").between(min_id, max_id))
    num_chunks = math.ceil(pending_count / _IDS_PER_BROADCAST)
    id_chunks = (
        pending_ids.where(f"pmod(hash(archive_id), {num_chunks}) = {i}")
        for i in range(num_chunks)
    )
    archive_chunks = (
        archives_in_range.join(F.broadcast(chunk), "archive_id", "left_semi")
        for chunk in id_chunks
    )
    return reduce(DataFrame.union, archive_chunks)


def _unpack_new_archives(
    pending_archives: DataFrame,
    archives: DataFrame,
    names: Sequence[str],
    staging_dir: str,
) -> DataFrame:
    """Extract pending archives and return their members with ``entity`` and ``target_path``."""
    entity = entity_name("member_name")
    target_path = F.when(
        entity.isin(names), landing_path("feed", "fetched_at", "member_name")
    )
    return (
        unpack_members(pending_archives, names, staging_dir)
        .join(archives.select("archive_id", "feed", "fetched_at"), "archive_id", "left")
        .withColumns(
            {"entity": entity, "target_path": target_path, "is_new": F.lit(True)}
        )
    )


def _resolve_member_statuses(
    members: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Merge new and previously logged members and compute each member's ``status``."""
    if earlier is not None:
        retained_members = earlier.join(members, "archive_id", "left_anti")
        members = members.unionByName(retained_members, allowMissingColumns=True)
    member_key = F.struct("archive_id", "member_number")
    latest_per_path = members.groupBy("target_path").agg(
        F.max(member_key).alias("winner")
    )
    status = (
        F.when(F.col("member_number") == FAILED_ARCHIVE, "failed")
        .when(F.col("target_path").isNull(), "skipped")
        .when(member_key == F.col("winner"), "landed")
        .otherwise("overwritten")
    )
    return skew_join(members, latest_per_path, ["target_path"], "left").select(
        "archive_id",
        "member_number",
        "member_name",
        "entity",
        status.alias("status"),
        "target_path",
        "size_bytes",
        "is_new",
    )
