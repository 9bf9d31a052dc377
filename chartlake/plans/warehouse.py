"""Warehouse models, their materialization as tables or views, and their refresh logic."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently, run_concurrently
from chartlake.entities import (
    BATCH_COLUMN,
    ENTITIES,
    EVENT_ENTITIES,
    PATIENTS,
    REFERENCE_ENTITIES,
    Entity,
)
from chartlake.models import intermediate, marts, staging
from chartlake.models.descriptions import with_column_comments
from chartlake.quality.checks import CheckResults, Suite, run_checks
from chartlake.quality.suites import WAREHOUSE_SUITE
from chartlake.sources.raw import RawTables
from chartlake.sources.stored import StoredTable
from chartlake.workspace import new_scratch_folder


@dataclass(frozen=True)
class Mart:
    """A mart computed in full from other models, as either a view or a materialized table.

    The ``looked_up`` columns come from a join that Spark eliminates unless one of them is read.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    stored: bool = False
    looked_up: tuple[str, ...] = ()


MARTS = {
    "dim_conditions": Mart(marts.condition_dimension, ("int_patient_conditions",)),
    "dim_medications": Mart(marts.medication_dimension, ("int_patient_medications",)),
    "fact_patient_encounters": Mart(
        marts.encounter_fact,
        ("int_patient_encounters",),
        looked_up=("days_between_encounters",),
    ),
    "fact_encounter_readmissions": Mart(
        marts.daily_readmissions, ("fact_patient_encounters",), stored=True
    ),
    "fact_encounters_by_month": Mart(
        marts.monthly_encounters, ("int_patient_encounters",), stored=True
    ),
    "fact_patient_conditions": Mart(
        marts.condition_fact, ("int_patient_conditions", "int_patient_encounters")
    ),
    "fact_patient_medications": Mart(lambda rows: rows, ("int_patient_medications",)),
    "fact_medications_by_age_group": Mart(
        marts.dispenses_by_age_group, ("int_patient_medications",)
    ),
}
AGE_BAND_MODEL = "age_group"
DIMENSIONS = {entity: f"dim_{entity.name}" for entity in REFERENCE_ENTITIES}

# The layer of each model, in dependency order.
LAYERS = {
    **{entity.staging_model: "staging" for entity in ENTITIES},
    AGE_BAND_MODEL: "seed",
    **{entity.intermediate_model: "intermediate" for entity in ENTITIES},
    **dict.fromkeys([*DIMENSIONS.values(), *MARTS], "mart"),
}

# The direct upstream models and raw tables of each model.
MODEL_INPUTS = {
    **{entity.staging_model: (f"raw_{entity.name}",) for entity in ENTITIES},
    AGE_BAND_MODEL: (),
    **{
        entity.intermediate_model: (entity.staging_model,)
        for entity in REFERENCE_ENTITIES
    },
    **{
        event.intermediate_model: (
            event.staging_model,
            PATIENTS.intermediate_model,
            AGE_BAND_MODEL,
        )
        for event in EVENT_ENTITIES
    },
    **{name: (entity.intermediate_model,) for entity, name in DIMENSIONS.items()},
    **{name: mart.inputs for name, mart in MARTS.items()},
}

_STAGING_ENTITIES = {entity.staging_model: entity for entity in ENTITIES}
_MERGE_KEYS = {
    **{entity.intermediate_model: entity.merge_key for entity in ENTITIES},
    **{name: entity.merge_key for entity, name in DIMENSIONS.items()},
}


def filter_new_batches(rows: DataFrame, table: StoredTable) -> DataFrame:
    """Return the rows ingested after the table's high-water mark, or all rows if it has none.

    The high-water mark is a literal, so Spark prunes older partitions without reading them.
    """
    high_water_mark = table.high_water_mark()
    return (
        rows
        if high_water_mark is None
        else rows.where(
            F.col(BATCH_COLUMN) > F.timestamp_micros(F.lit(high_water_mark))
        )
    )


class Warehouse:
    """The models built from a set of raw tables, with materialized tables stored under ``root``.

    Table writes are atomic, and each incremental step resumes from its own table's high-water
    mark, so rerunning an interrupted job completes it.
    """

    def __init__(self, raw: RawTables, root: str):
        self.spark = raw.spark
        self.raw = raw
        self.root = root
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create an empty warehouse over ``data_dir`` in the session's shared scratch folder."""
        return cls(RawTables(spark, data_dir), new_scratch_folder(spark, "warehouse"))

    def before(self, cutoff: datetime | None) -> Warehouse:
        """Return a copy that shares these tables but reads only batches ingested before ``cutoff``."""
        warehouse = copy(self)
        warehouse.raw = self.raw.before(cutoff)
        return warehouse

    def table(self, name: str) -> StoredTable:
        """Return the versioned table with the given name."""
        if name not in self._tables:
            key = _MERGE_KEYS.get(name, ())
            high_water_expr = F.unix_micros(BATCH_COLUMN) if key else None
            self._tables[name] = StoredTable(
                self.spark, f"{self.root}/{name}", key, high_water_expr
            )
        return self._tables[name]

    def model(self, name: str) -> DataFrame:
        """Read any model in ``LAYERS``, with descriptions attached as column comments."""
        if name in _STAGING_ENTITIES:
            return with_column_comments(
                staging.stage(
                    self.raw.read(_STAGING_ENTITIES[name]), _STAGING_ENTITIES[name]
                ),
                name,
            )
        if name in MARTS and not MARTS[name].stored:
            return self._derive(name)
        return self.table(name).read()

    def refresh(self, full: bool = False) -> CheckResults:
        """Refresh every model, register each as a temp view, and run the data quality checks.

        Only new batches are merged, unless ``full`` is set to force a rebuild. Failed checks are
        reported but do not remove rows.
        """
        self.load_all(full)
        *_, results = run_concurrently(
            self.spark,
            self.store_age_bands,
            *(
                partial(self.load_dimension, entity, full)
                for entity in REFERENCE_ENTITIES
            ),
            self.store_marts,
            partial(self.check, WAREHOUSE_SUITE),
        )
        self.register_views()
        return results

    def load_all(self, full: bool = False) -> None:
        """Load the six intermediate tables. Events load last because they depend on patients."""
        for entities in (REFERENCE_ENTITIES, EVENT_ENTITIES):
            map_concurrently(
                self.spark, lambda entity: self.load(entity, full), entities
            )

    def load(
        self, entity: Entity, full: bool = False, remove_stale: bool = False
    ) -> None:
        """Merge an entity's new batches into its intermediate table, or rebuild it if ``full``.

        Ages are not recomputed for existing events. If the new version of an event has no age
        band, the existing version is retained unless ``remove_stale`` is set.
        """
        table = self.table(entity.intermediate_model)
        raw = self.raw.read(entity)
        if full or not table.exists():
            table.replace(
                with_column_comments(self.build(entity, raw), entity.intermediate_model)
            )
        elif not (new_rows := filter_new_batches(raw, table)).isEmpty():
            is_stale = (
                intermediate.is_unbanded()
                if remove_stale and entity in EVENT_ENTITIES
                else None
            )
            table.merge(
                self.build(entity, new_rows, keep_unbanded=remove_stale),
                remove_if=is_stale,
            )

    def load_dimension(self, entity: Entity, full: bool = False) -> None:
        """Merge new rows from an intermediate table into its dimension."""
        table = self.table(DIMENSIONS[entity])
        rows = self.model(entity.intermediate_model)
        if full or not table.exists():
            table.replace(rows)
        elif not (new_rows := filter_new_batches(rows, table)).isEmpty():
            table.merge(new_rows)

    def build(
        self, entity: Entity, raw: DataFrame, keep_unbanded: bool = False
    ) -> DataFrame:
        """Build an intermediate model from raw rows, using the stored patients for event ages."""
        if entity in REFERENCE_ENTITIES:
            return intermediate.build_register_model(raw, entity)
        patients = self.model(PATIENTS.intermediate_model)
        return intermediate.build_event_model(
            raw, patients, entity, keep_unbanded=keep_unbanded
        )

    def store_age_bands(self) -> DataFrame:
        """Write the age band seed table and return it."""
        bands = with_column_comments(
            intermediate.build_age_band_table(self.spark), AGE_BAND_MODEL
        )
        return self.table(AGE_BAND_MODEL).replace(bands)

    def store_marts(self) -> None:
        """Rebuild the ``MARTS`` that are materialized as tables."""
        names = [name for name, mart in MARTS.items() if mart.stored]
        map_concurrently(
            self.spark, lambda n: self.table(n).replace(self._derive(n)), names
        )

    def check(self, suite: Suite) -> CheckResults:
        """Run data quality checks on the models and write the report to ``check_results``."""
        return run_checks(suite, self.model, self.table("check_results"))

    def register_views(self) -> None:
        """Register every model as a temp view of the same name."""
        map_concurrently(
            self.spark, lambda n: self.model(n).createOrReplaceTempView(n), LAYERS
        )

    def row_counts(self) -> DataFrame:
        """Return the layer and row count of each model."""
        counts = (
            self.model(name).select(F.lit(name), F.lit(layer), F.count("*"))
            for name, layer in LAYERS.items()
        )
        return reduce(DataFrame.union, counts).toDF("model", "layer", "row_count")

    def _derive(self, name: str) -> DataFrame:
        return with_column_comments(
            MARTS[name].build(*map(self.model, MARTS[name].inputs)), name
        )
