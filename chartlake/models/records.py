"""Models computed directly from the raw tables, for queries that run without a warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartlake.entities import PATIENTS, Entity
from chartlake.functions.text import class_label
from chartlake.models import intermediate, staging
from chartlake.sources.raw import RawTables


@dataclass(frozen=True)
class Records:
    """Typed views over the raw tables. Request only the columns needed to reduce shuffle size."""

    raw: RawTables

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Records:
        """Create an instance backed by the raw tables in ``data_dir``."""
        return cls(RawTables(spark, data_dir))

    def staged(self, entity: Entity, *columns: str) -> DataFrame:
        """Return all staged rows, including superseded versions and duplicates."""
        return staging.stage(self.raw.read(entity), entity, columns)

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the latest row per key, labeling ``encounter_class`` if it is in ``columns``."""
        latest_df = staging.current(self.raw.read(entity), entity, columns)
        if "encounter_class" in columns:
            latest_df = latest_df.withColumn(
                "encounter_class", class_label("encounter_class")
            )
        return latest_df

    def births(self) -> DataFrame:
        """Return the ID and birth date from each patient's latest record."""
        return self.current(PATIENTS, "patient_id", "birth_date")

    def model(self, entity: Entity, *columns: str) -> DataFrame:
        """Build the encounter, condition or medication model: latest records with an age band."""
        return intermediate.build_event_model(
            self.raw.read(entity), self.births(), entity, columns
        )
