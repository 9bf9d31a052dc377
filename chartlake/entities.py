"""Fields, types and record keys of the six source entities delivered by care sites."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

BATCH_COLUMN = "ingested_at"


class FieldType(Enum):
    """The logical type of a raw string field."""

    TEXT = "text"
    NUMBER = "number"
    DATE = "date"
    TIME = "time"


@dataclass(frozen=True)
class Field:
    """A source column and its staging name (a name prefix for dates and timestamps)."""

    raw: str
    name: str
    kind: FieldType


@dataclass(frozen=True)
class Entity:
    """A record type. Staged rows with the same ``key`` values are versions of the same record."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    surrogate_key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The source column names in schema order."""
        return [field.raw for field in self.fields]

    def columns_through(self, *columns: str) -> list[str]:
        """Return the source columns up to and including the rightmost of ``columns``.

        Ties between record versions are broken from left to right, so this prefix is enough to
        determine the current values of the requested columns.
        """
        return self.columns[: max(map(self.columns.index, columns)) + 1]

    @property
    def schema(self) -> StructType:
        """The raw table schema: all source columns as strings, followed by the batch timestamp."""
        string_fields = [StructField(column, StringType()) for column in self.columns]
        return StructType([*string_fields, StructField(BATCH_COLUMN, TimestampType())])

    @property
    def merge_key(self) -> tuple[str, ...]:
        """The columns used to match incoming rows to existing rows in an upsert."""
        return (self.surrogate_key,) if self.surrogate_key else self.key

    @property
    def staging_model(self) -> str:
        """The name of the staging model, which holds every source row with typed columns."""
        return f"stg_{self.name}"

    @property
    def intermediate_model(self) -> str:
        """The name of the intermediate model, which is deduplicated to one row per record."""
        return (
            f"int_patient_{self.name}" if self in EVENT_ENTITIES else f"int_{self.name}"
        )


def _text(raw: str, name: str | None = None) -> Field:
    return Field(raw, name or raw, FieldType.TEXT)


def _number(raw: str, name: str | None = None) -> Field:
    return Field(raw, name or raw, FieldType.NUMBER)


def _date(raw: str, name: str | None = None) -> Field:
    return Field(raw, name or raw, FieldType.DATE)


def _time(raw: str) -> Field:
    return Field(raw, raw, FieldType.TIME)


PATIENTS = Entity(
    "patients",
    (
        _text("id", "patient_id"),
        _date("birthdate", "birth"),
        _date("deathdate", "death"),
        _text("ssn", "social_security_number"),
        _text("drivers", "drivers_license"),
        _text("passport", "passport_number"),
        _text("prefix"),
        _text("first", "first_name"),
        _text("last", "last_name"),
        _text("suffix"),
        _text("maiden", "maiden_name"),
        _text("marital", "marital_status"),
        _text("race"),
        _text("ethnicity"),
        _text("gender"),
        _text("birthplace"),
        _text("address"),
        _text("city"),
        _text("state"),
        _text("county"),
        _text("zip", "zip_code"),
        _number("lat"),
        _number("lon"),
        _number("healthcare_expenses"),
        _number("healthcare_coverage"),
    ),
    key=("patient_id",),
)

ORGANIZATIONS = Entity(
    "organizations",
    (
        _text("id", "organization_id"),
        _text("name"),
        _text("address"),
        _text("city"),
        _text("state"),
        _text("zip", "zip_code"),
        _number("lat"),
        _number("lon"),
        _text("phone"),
        _number("revenue"),
        _number("utilization"),
    ),
    key=("organization_id",),
)

PROVIDERS = Entity(
    "providers",
    (
        _text("id", "provider_id"),
        _text("organization", "organization_id"),
        _text("name"),
        _text("gender"),
        _text("speciality"),
        _text("address"),
        _text("city"),
        _text("state"),
        _text("zip", "zip_code"),
        _number("lat"),
        _number("lon"),
    ),
    key=("provider_id",),
)

ENCOUNTERS = Entity(
    "encounters",
    (
        _text("id", "encounter_id"),
        _time("start"),
        _time("stop"),
        _text("patient", "patient_id"),
        _text("organization", "organization_id"),
        _text("provider", "provider_id"),
        _text("payer", "payer_id"),
        _text("encounterclass", "encounter_class"),
        _text("code", "encounter_code"),
        _text("description", "encounter_description"),
        _number("base_encounter_cost"),
        _number("total_claim_cost"),
        _number("payer_coverage"),
        _text("reasoncode", "reason_code"),
        _text("reasondescription", "reason_description"),
    ),
    key=("encounter_id",),
)

CONDITIONS = Entity(
    "conditions",
    (
        _text("patient", "patient_id"),
        _text("encounter", "encounter_id"),
        _text("code", "condition_code"),
        _text("description", "condition_description"),
        _date("start"),
        _date("stop"),
    ),
    key=("encounter_id", "condition_code"),
)

MEDICATIONS = Entity(
    "medications",
    (
        _text("patient", "patient_id"),
        _text("payer", "payer_id"),
        _text("encounter", "encounter_id"),
        _text("code", "medication_code"),
        _text("description", "medication_description"),
        _number("base_cost"),
        _number("payer_coverage"),
        _number("dispenses"),
        _number("totalcost", "total_cost"),
        _time("start"),
        _time("stop"),
        _text("reasoncode", "reason_code"),
        _text("reasondescription", "reason_description"),
    ),
    key=(
        "encounter_id",
        "medication_code",
        "start_at",
        "stop_at",
        "base_cost",
        "dispenses",
    ),
    surrogate_key="patient_medication_id",
)

REFERENCE_ENTITIES = (PATIENTS, ORGANIZATIONS, PROVIDERS)
EVENT_ENTITIES = (ENCOUNTERS, CONDITIONS, MEDICATIONS)
ENTITIES = REFERENCE_ENTITIES + EVENT_ENTITIES
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)


def parse_entity_names(names: str | Iterable[str]) -> list[str]:
    """Parse an iterable or comma-separated string into sorted, unique, trimmed, lowercase names."""
    raw_names = names.split(",") if isinstance(names, str) else names
    return sorted({name.strip().lower() for name in raw_names} - {""})


def get_entity(name: str) -> Entity:
    """Look up an entity by name, raising ``ValueError`` if it is unknown."""
    if name not in ENTITY_NAMES:
        raise ValueError(
            f"unknown entity {name!r}; choose from {', '.join(ENTITY_NAMES)}"
        )
    return ENTITIES[ENTITY_NAMES.index(name)]


def make_raw_entity(name: str, columns: Iterable[str]) -> Entity:
    """Create a raw-only entity. No model reads it, so it has only string fields and no key."""
    return Entity(name, tuple(map(_text, columns)), key=())
