"""Discover and validate the batches in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, ENTITIES, ENTITY_NAMES
from chartlake.functions.parsing import is_full_match, parse_batch_timestamp
from chartlake.functions.paths import LANDING_PATH_PATTERN, entity_name
from chartlake.ingest.ledger import with_batch_state
from chartlake.sources.csv_files import inspect_contents


def classify_files(
    files: DataFrame, expected: Sequence[str] = ENTITY_NAMES
) -> DataFrame:
    """Parse ``feed``, ``ingested_at`` and ``entity`` from each ``path`` and add a ``verdict``.

    The verdict is ``accepted``, or the first reason to ignore the file: ``bad_path``, ``not_csv``,
    ``bad_stamp`` or ``unexpected``. An empty ``expected`` accepts every entity.
    """
    valid_path = F.when(
        is_full_match(F.col("path"), LANDING_PATH_PATTERN), F.col("path")
    )
    parsed_paths = files.withColumns(
        {
            "feed": F.substring_index(valid_path, "/", 1),
            BATCH_COLUMN: parse_batch_timestamp(
                F.split_part(valid_path, F.lit("/"), F.lit(2))
            ),
            "entity": entity_name(valid_path),
        }
    )
    verdict = (
        F.when(F.isnull("feed"), "bad_path")
        .when(~F.col("path").rlike(r"(?i)\.csv\z"), "not_csv")
        .when(F.isnull(BATCH_COLUMN), "bad_stamp")
        .when(F.lit(bool(expected)) & ~F.col("entity").isin(*expected), "unexpected")
        .otherwise("accepted")
    )
    return parsed_paths.withColumn("verdict", verdict)


def batch_files(files: DataFrame, expected: Sequence[str] = ENTITY_NAMES) -> DataFrame:
    """Return the classified CSV files that belong to a batch, including unexpected entities."""
    return classify_files(files, expected).where(
        "verdict IN ('accepted', 'unexpected')"
    )


def missing_entities(expected: Sequence[str]) -> Column:
    """Aggregate a batch's files into a comma-separated list of missing expected entities."""
    missing_names = (
        F.when(~F.bool_or(F.col("entity") == name), name) for name in sorted(expected)
    )
    return F.concat_ws(",", *missing_names).alias("missing_entities")


def get_batch_status(
    files: DataFrame, ledger: DataFrame, expected: Sequence[str] = ENTITY_NAMES
) -> DataFrame:
    """Return each landed batch's ledger state, file count, arrival time and missing entities."""
    batches = (
        batch_files(files, expected)
        .groupBy("feed", BATCH_COLUMN)
        .agg(
            F.count("*").alias("file_count"),
            F.max("modified_at").alias("arrived_at"),
            missing_entities(expected),
        )
    )
    return with_batch_state(batches, ledger).select(
        "feed", BATCH_COLUMN, "state", "file_count", "arrived_at", "missing_entities"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing, extra and reordered columns for each readable file of a known entity."""
    accepted_files = classify_files(files).where("verdict = 'accepted'")
    headers = inspect_contents(accepted_files.select("path", "entity", "content"))
    schemas = F.map_from_arrays(
        F.lit(list(ENTITY_NAMES)),
        F.lit([",".join(entity.columns) for entity in ENTITIES]),
    )
    headers_with_schema = headers.where("problem IS NULL").withColumn(
        "schema", F.split(schemas[F.col("entity")], ",")
    )

    def diff_columns(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    is_reordered = F.array_intersect("header", "schema") != F.array_intersect(
        "schema", "header"
    )
    return headers_with_schema.select(
        "path",
        "entity",
        diff_columns("schema", "header").alias("missing_columns"),
        diff_columns("header", "schema").alias("extra_columns"),
        is_reordered.alias("reordered"),
    )
