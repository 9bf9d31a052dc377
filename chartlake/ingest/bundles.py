"""Load FHIR bundles into the raw tables, as a second input format alongside CSV."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.entities import BATCH_COLUMN, ENTITIES, Entity
from chartlake.sources.fhir import (
    ENTRY_KEY,
    UNREADABLE,
    explode_bundle_entries,
    resolve_references,
)
from chartlake.sources.fhir_mapping import RESOURCE_SCHEMAS, flatten
from chartlake.sources.raw import SOURCE, RawTables
from chartlake.workspace import working_tables

UNREADABLE_BUNDLES = "unreadable bundles"


def read_bundles(
    spark: SparkSession,
    path: str,
    one_per_file: bool = False,
    batch_timestamp: datetime | None = None,
) -> DataFrame:
    """Read a directory of bundles (one per line or per file) as input for ``ingest_bundles``."""
    text_df = spark.read.text(path, wholetext=one_per_file, recursiveFileLookup=True)
    return text_df.where("value != ''").select(
        F.col("_metadata.file_path").alias("bundle_id"),
        F.lit(batch_timestamp).cast("timestamp").alias("fetched_at"),
        F.col("value").alias("content"),
    )


def ingest_bundles(bundles: DataFrame, raw: RawTables) -> None:
    """Flatten bundles (``bundle_id``, ``fetched_at``, ``content``) into the six raw tables.

    The batch timestamp is ``fetched_at``, or the bundle's timestamp if that is null. Each record
    stores its bundle's ID and content hash, so reloads are idempotent while other bundles and files
    in the same batch can still be appended. Unreadable bundles are reported as findings.
    """
    source_id = F.concat_ws("#", F.col("bundle_id").cast("string"), F.md5("content"))
    keyed_bundles = bundles.select(
        source_id.alias(SOURCE), F.col("fetched_at").alias(BATCH_COLUMN), "content"
    )
    with working_tables(raw.spark) as materialize:
        entries = materialize(explode_bundle_entries(keyed_bundles))
        unreadable_bundles = entries.where(
            F.col("type").eqNullSafe(UNREADABLE) & F.isnull("position")
        )
        raw.findings.report(
            UNREADABLE_BUNDLES, unreadable_bundles.select(F.col(SOURCE).alias("bundle"))
        )
        supported_entries = entries.where(F.col("type").isin(*RESOURCE_SCHEMAS))
        resolved_entries = materialize(
            supported_entries.select(*ENTRY_KEY, BATCH_COLUMN, "type", "resource")
            .join(resolve_references(entries), ENTRY_KEY, "left")
            .sortWithinPartitions("type")
        )

        def load_entity(entity: Entity) -> None:
            raw.append(
                entity, flatten(raw.not_yet_in(entity, resolved_entries), entity)
            )

        map_concurrently(raw.spark, load_entity, ENTITIES)


def records_as_json(raw: RawTables) -> DataFrame:
    """Union the records of all six raw tables as JSON, for inspecting the output of a load."""
    entity_dfs = (
        raw.read(entity).select(
            F.lit(entity.name), BATCH_COLUMN, F.to_json(F.struct(*entity.columns))
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.union, entity_dfs).toDF("entity", BATCH_COLUMN, "record")
