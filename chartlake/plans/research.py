"""Export research extracts with pseudonymised ids and generalised dates and locations."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.entities import EVENT_ENTITIES, PATIENTS, Entity
from chartlake.functions.text import non_blank
from chartlake.models.records import Records
from chartlake.operators.joins import skew_join
from chartlake.sources.stored import StoredTable

logger = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ("gender", "state", "birth_decade")

# Block size and inner and outer padding bytes (ipad, opad) for HMAC-SHA-256.
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


@dataclass(frozen=True)
class ResearchExtract:
    """The exported tables and the number of patients with suppressed quasi-identifiers."""

    patients: DataFrame
    events: Mapping[str, DataFrame]
    suppressed: int


def export_extract(
    records: Records, destination: str, secret: str, k: int = 5
) -> ResearchExtract:
    """Write a patient table and three event tables under ``destination``, linked by tokens.

    Exports current patients that have an id and a birth date. If fewer than ``k`` of them share a
    gender, state and birth decade, all three are set to null. Tokens are deterministic per secret.
    The derived key appears in query plans, so Spark's logs are as sensitive as the secret.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    spark = records.raw.spark

    def export_entity(entity: Entity) -> DataFrame:
        rows = (
            _build_anonymised_profiles(records, k)
            if entity is PATIENTS
            else _select_extract_events(records, entity)
        )
        id_columns = [
            column
            for column in ("patient_id", "encounter_id")
            if column in rows.columns
        ]
        tokens = (
            pseudonymise(name, secret).alias(name.replace("_id", "_token"))
            for name in id_columns
        )
        table = StoredTable(spark, f"{destination}/{entity.name}")
        return table.replace(
            rows.select(*tokens, *rows.drop(*id_columns).columns).sortWithinPartitions(
                1
            )
        )

    patients, *events = map_concurrently(
        spark, export_entity, (PATIENTS, *EVENT_ENTITIES)
    )
    suppressed_count = patients.where("birth_decade IS NULL").count()
    logger.warning("%d patients are released without their profile", suppressed_count)
    return ResearchExtract(
        patients,
        {e.name: rows for e, rows in zip(EVENT_ENTITIES, events)},
        suppressed_count,
    )


def pseudonymise(column: str, secret: str) -> Column:
    """Return the HMAC-SHA-256 of ``column:value`` keyed by the secret's digest, or null if blank."""
    key = hashlib.sha256(secret.encode()).digest().ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in _HMAC_PADS
    )
    message = F.concat(
        F.lit(f"{column}:"), F.when(non_blank(column), F.col(column))
    ).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def _build_anonymised_profiles(records: Records, k: int) -> DataFrame:
    patients = records.current(PATIENTS, "patient_id", "birth_date", "gender", "state")
    eligible = patients.where(
        non_blank("patient_id") & F.isnotnull("birth_date")
    ).withColumn("birth_decade", F.year("birth_date") - F.year("birth_date") % 10)
    small_groups = (
        eligible.groupBy(*QUASI_IDENTIFIERS).count().where(F.col("count") < k)
    )
    flagged = skew_join(
        eligible, small_groups, QUASI_IDENTIFIERS, "left", nulls_match=True
    )
    masked_columns = (
        F.when(F.isnull("count"), F.col(column)).alias(column)
        for column in QUASI_IDENTIFIERS
    )
    return flagged.select("patient_id", *masked_columns)


def _select_extract_events(records: Records, entity: Entity) -> DataFrame:
    code_column = f"{entity.name.removesuffix('s')}_code"
    events = records.model(
        entity, "patient_id", "encounter_id", code_column, "start_date"
    )
    return events.where(non_blank("patient_id")).selectExpr(
        "patient_id",
        "encounter_id",
        f"{code_column} AS code",
        "year(start_date) AS start_year",
    )
