"""Raw tables: delivered records stored as strings, with one Parquet table per entity."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.entities import BATCH_COLUMN, ENTITIES, Entity, make_raw_entity
from chartlake.findings import FindingsStore
from chartlake.functions.times import format_instant
from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.sources.folders import HadoopFolder
from chartlake.workspace import materialize_to_parquet

# Lineage column, stored alongside the delivered columns: a record's source file or bundle.
SOURCE = "_source"

_TABLE_NAME = re.compile(r"raw_(.*)\.parquet")
_STAGING_DIR = "_incoming"
_PUBLISHED = "published"
_ESCAPE_PREFIX = "_delivered_"


@dataclass(frozen=True)
class RawTables:
    """A folder with one ``raw_<entity>.parquet`` table per entity.

    Tables are written with one partition per batch, so filters on ``ingested_at`` prune
    partitions. Unpartitioned tables with an ``ingested_at`` column can also be read.
    """

    spark: SparkSession
    root: str
    ingested_before: datetime | None = None

    def path(self, entity: Entity) -> str:
        """Return the path of the entity's table."""
        return f"{self.root}/raw_{quote(entity.name, safe='')}.parquet"

    @property
    def findings(self) -> FindingsStore:
        """The data quality findings for deliveries to these tables."""
        return FindingsStore(self.spark, f"{self.root}/findings")

    def delivered_entities(self) -> list[Entity]:
        """List all entities that have records, including undeclared ones."""
        root = HadoopFolder(self.spark, self.root)
        matches = filter(None, map(_TABLE_NAME.fullmatch, root.names()))
        return [
            make_raw_entity(unquote(match[1]), ())
            for match in matches
            if root.data_files(match[0])
        ]

    def before(self, cutoff: datetime | None) -> RawTables:
        """Return a view of the rows ingested before ``cutoff``, or of all rows if it is None."""
        return replace(self, ingested_before=cutoff)

    def read(self, entity: Entity) -> DataFrame:
        """Read the table with its declared schema. Columns missing from a file are null."""
        df = self.spark.read.schema(entity.schema).parquet(self.path(entity))
        if self.ingested_before is None:
            return df
        return df.where(F.col(BATCH_COLUMN) < self.ingested_before)

    def read_as_delivered(self, entity: Entity) -> DataFrame:
        """Read the table with the merged schema of all batches, using ``stored_name`` columns."""
        stored_columns = self.spark.read.parquet(
            self.path(entity), mergeSchema=True
        ).columns
        return self.read(
            make_raw_entity(
                entity.name, sorted({*stored_columns} - {SOURCE, BATCH_COLUMN})
            )
        )

    def read_with_sources(self, entity: Entity) -> DataFrame:
        """Read the table with every column ``append`` needs to copy it unchanged to another."""
        stored_columns = self.spark.read.parquet(
            self.path(entity), mergeSchema=True
        ).columns
        columns = dict.fromkeys(
            name
            for name in (*entity.columns, *stored_columns, SOURCE)
            if name != BATCH_COLUMN
        )
        df = self.read(make_raw_entity(entity.name, columns))
        return df.withColumn(SOURCE, F.coalesce(SOURCE, F.lit(_PUBLISHED)))

    def create(self, entities: Iterable[Entity] = ENTITIES) -> None:
        """Create any missing tables, so that an entity with no deliveries reads as empty."""
        for entity in entities:
            HadoopFolder(self.spark, self.path(entity)).create()

    def register_views(self) -> None:
        """Register each table as a temporary view named ``raw_<entity>``."""
        for entity in ENTITIES:
            self.read(entity).createOrReplaceTempView(f"raw_{entity.name}")

    def append(self, entity: Entity, df: DataFrame) -> None:
        """Append rows to their batch partitions, writing one file per task and batch.

        Files are written to a staging folder that readers ignore, then moved into the table once
        Spark has written ``_SUCCESS``. If the move is interrupted, the next ``not_yet_in`` call
        completes it. This makes the append all-or-nothing, even without atomic renames.
        """
        table = HadoopFolder(self.spark, self.path(entity))
        # Format partition values in UTC so they don't depend on the session time zone.
        writer = df.withColumn(
            BATCH_COLUMN, format_instant(BATCH_COLUMN)
        ).write.partitionBy(BATCH_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        with table.scratch(_STAGING_DIR, keep_on_error=True) as staging_dir:
            writer.parquet(
                f"{table.path}/{staging_dir}", mode="append", compression="snappy"
            )
            _publish_staged_files(table, staging_dir)

    def not_yet_in(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Return the rows whose ``_source`` and batch combination is not yet in the table."""
        table = HadoopFolder(self.spark, self.path(entity))
        for name in table.names():
            if name.startswith(_STAGING_DIR) and table.has(f"{name}/_SUCCESS"):
                _publish_staged_files(table, name)
        if not table.data_files(""):
            return df
        bounds = df.agg(
            F.min(F.unix_micros(BATCH_COLUMN)), F.max(F.unix_micros(BATCH_COLUMN))
        ).first()
        in_batch_range = F.col(BATCH_COLUMN).between(
            *(F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
        )
        existing = self.spark.read.schema(
            f"{SOURCE} string, {BATCH_COLUMN} timestamp"
        ).parquet(table.path)
        existing_keys = broadcast_if_small(
            materialize_to_parquet(existing.where(in_batch_range).distinct())
        )
        return skew_join(df, existing_keys, [SOURCE, BATCH_COLUMN], "left_anti")

    def publish(
        self, entity: Entity, batches: DataFrame, source: str = _PUBLISHED
    ) -> None:
        """Append complete batches, skipping those already loaded from this ``source``.

        Large batches are split across multiple tasks and files.
        """
        new_rows = self.not_yet_in(entity, batches.withColumn(SOURCE, F.lit(source)))
        self.append(entity, new_rows.hint("rebalance", BATCH_COLUMN))


def stored_name(column: str) -> str:
    """Return the stored name of a delivered column, escaping reserved or invalid names."""
    is_allowed = column not in ("", BATCH_COLUMN) and not column.startswith("_")
    return column if is_allowed else f"{_ESCAPE_PREFIX}{column}"


def original_name(column: str) -> str:
    """Return the column name as delivered. This is the inverse of ``stored_name``."""
    return column.removeprefix(_ESCAPE_PREFIX)


def _publish_staged_files(table: HadoopFolder, staging_dir: str) -> None:
    """Move the remaining files of a fully written staging folder into the table's partitions."""
    existing_partitions = set(table.names())
    for partition in table.data_files(staging_dir):
        if partition not in existing_partitions:
            table.rename(f"{staging_dir}/{partition}", partition)
            continue
        for name in set(table.data_files(f"{staging_dir}/{partition}")) - set(
            table.names(partition)
        ):
            table.rename(f"{staging_dir}/{partition}/{name}", f"{partition}/{name}")
