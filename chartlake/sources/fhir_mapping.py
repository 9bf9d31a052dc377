"""Map FHIR R4 resource fields to the columns of the six raw entities.

Values remain strings, as in CSV deliveries, and missing fields are null. For arrays, the mapping
uses the first element, or the first one that matches a condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.entities import (
    BATCH_COLUMN,
    CONDITIONS,
    ENCOUNTERS,
    MEDICATIONS,
    ORGANIZATIONS,
    PATIENTS,
    PROVIDERS,
    Entity,
)
from chartlake.operators.joins import skew_join
from chartlake.sources.fhir import CODEABLE_CONCEPT, ENTRY_KEY
from chartlake.sources.raw import SOURCE

_MONEY = "struct<value: string>"
_PERIOD = "struct<start: string, end: string>"
_EXTENSIONS = """array<struct<
    url: string,
    valueDecimal: string,
    valueAddress: struct<text: string>,
    extension: array<struct<url: string, valueString: string, valueDecimal: string>>>>"""
_ADDRESSES = f"""array<struct<line: array<string>, city: string, district: string, state: string,
    postalCode: string, extension: {_EXTENSIONS}>>"""
_NAMES = """array<struct<use: string, text: string, family: string, given: array<string>,
    prefix: array<string>, suffix: array<string>>>"""

# Read schema for each resource type. References are resolved separately.
RESOURCE_SCHEMAS = {
    "Patient": f"""id string, birthDate string, deceasedDateTime string, gender string,
        identifier array<struct<type: {CODEABLE_CONCEPT}, value: string>>, name {_NAMES},
        maritalStatus {CODEABLE_CONCEPT}, address {_ADDRESSES}, extension {_EXTENSIONS}""",
    "Organization": f"""id string, name string, address {_ADDRESSES}, extension {_EXTENSIONS},
        telecom array<struct<system: string, value: string>>""",
    "Practitioner": f"id string, name {_NAMES}, gender string, address {_ADDRESSES}",
    "PractitionerRole": f"specialty array<{CODEABLE_CONCEPT}>",
    "Encounter": f"""id string, period {_PERIOD}, class struct<code: string>,
        type array<{CODEABLE_CONCEPT}>, reasonCode array<{CODEABLE_CONCEPT}>""",
    "Condition": f"code {CODEABLE_CONCEPT}, onsetDateTime string, abatementDateTime string",
    "MedicationRequest": f"""authoredOn string, medicationCodeableConcept {CODEABLE_CONCEPT},
        reasonCode array<{CODEABLE_CONCEPT}>,
        dispenseRequest struct<validityPeriod: {_PERIOD}, numberOfRepeatsAllowed: decimal(37)>""",
    "ExplanationOfBenefit": f"""prescription struct<reference: string>,
        item array<struct<unitPrice: {_MONEY}>>, total array<struct<amount: {_MONEY}>>,
        payment struct<amount: {_MONEY}>""",
}

# FHIR codes mapped to the values used in CSV deliveries. Unmapped codes pass through unchanged.
GENDERS = {"female": "F", "male": "M", "unknown": "U"}
ENCOUNTER_CLASSES = {
    "AMB": "ambulatory",
    "EMER": "emergency",
    "HH": "home",
    "IMP": "inpatient",
    "VR": "virtual",
}


def flatten(entries: DataFrame, entity: Entity) -> DataFrame:
    """Flatten entries with resolved ``targets`` into an entity's raw rows, with ``_source``."""
    mapped = {
        PATIENTS: _map_patients,
        ORGANIZATIONS: _map_organizations,
        PROVIDERS: _map_providers,
        ENCOUNTERS: _map_encounters,
        CONDITIONS: _map_conditions,
        MEDICATIONS: _map_medications,
    }[entity](entries)
    return mapped.select(*entity.columns, SOURCE, BATCH_COLUMN)


def _map_patients(entries: DataFrame) -> DataFrame:
    official_name = _first_match("r.name", "x.use = 'official'")
    fallback_name = _first_match("r.name", "x.use IS NULL")
    name = f"coalesce({official_name}, {fallback_name})"

    def get_identifier(type_code: str) -> str:
        return (
            _first_match("r.identifier", f"{_code('x.type')} = '{type_code}'")
            + ".value"
        )

    return _select_resources(
        entries,
        "Patient",
        id="r.id",
        birthdate="r.birthDate",
        deathdate=_date_part("r.deceasedDateTime"),
        ssn=get_identifier("SS"),
        drivers=get_identifier("DL"),
        passport=get_identifier("PPN"),
        prefix=f"get({name}.prefix, 0)",
        first=f"get({name}.given, 0)",
        last=f"{name}.family",
        suffix=f"get({name}.suffix, 0)",
        maiden=_first_match("r.name", "x.use = 'maiden'") + ".family",
        marital=_code("r.maritalStatus"),
        race=_extension("r", "race", "text") + ".valueString",
        ethnicity=_extension("r", "ethnicity", "text") + ".valueString",
        gender=_map_code("r.gender", GENDERS),
        birthplace=_extension("r", "patient-birthPlace") + ".valueAddress.text",
        county="get(r.address, 0).district",
        healthcare_expenses=_extension("r", "lifetime-expenses") + ".valueDecimal",
        healthcare_coverage=_extension("r", "lifetime-coverage") + ".valueDecimal",
        **_address_columns(),
    )


def _map_organizations(entries: DataFrame) -> DataFrame:
    return _select_resources(
        entries,
        "Organization",
        id="r.id",
        name="r.name",
        phone=_first_match("r.telecom", "x.system = 'phone'") + ".value",
        revenue=_extension("r", "revenue") + ".valueDecimal",
        utilization=_extension("r", "utilization") + ".valueDecimal",
        **_address_columns(),
    )


def _map_providers(entries: DataFrame) -> DataFrame:
    name_parts = "array(get(get(r.name, 0).given, 0), get(r.name, 0).family)"
    practitioners = _select_resources(
        entries,
        "Practitioner",
        id="r.id",
        name=f"coalesce(get(r.name, 0).text, {_join_non_null(name_parts, ' ')})",
        gender=_map_code("r.gender", GENDERS),
        **_address_columns(),
    )
    roles = _select_resources(
        entries,
        "PractitionerRole",
        about="targets.practitioner.position",
        organization="targets.organization.id",
        speciality=_display_text("get(r.specialty, 0)"),
    )
    return _join_details(practitioners, roles)


def _map_encounters(entries: DataFrame) -> DataFrame:
    encounters = _select_resources(
        entries,
        "Encounter",
        id="r.id",
        start="r.period.start",
        stop="r.period.end",
        patient="targets.subject.id",
        organization="targets.site.id",
        provider="targets.participant.id",
        encounterclass=_map_code("r.class.code", ENCOUNTER_CLASSES),
        **_concept_columns("get(r.type, 0)"),
        **_concept_columns("get(r.reasonCode, 0)", "reason"),
    )
    claims = _map_claims(
        entries, about="if(r.prescription IS NULL, targets.billed.position, NULL)"
    )
    column_renames = {
        "base_cost": "base_encounter_cost",
        "totalcost": "total_claim_cost",
    }
    return _join_details(encounters, claims.withColumnsRenamed(column_renames))


def _map_conditions(entries: DataFrame) -> DataFrame:
    return _select_resources(
        entries,
        "Condition",
        patient="targets.subject.id",
        encounter="targets.encounter.id",
        start=_date_part("r.onsetDateTime"),
        stop=_date_part("r.abatementDateTime"),
        **_concept_columns("r.code"),
    )


def _map_medications(entries: DataFrame) -> DataFrame:
    requests = _select_resources(
        entries,
        "MedicationRequest",
        patient="targets.subject.id",
        encounter="targets.encounter.id",
        start="r.authoredOn",
        stop="r.dispenseRequest.validityPeriod.end",
        dispenses="string(r.dispenseRequest.numberOfRepeatsAllowed + 1)",
        **_concept_columns(
            "coalesce(r.medicationCodeableConcept, targets.medication.code)"
        ),
        **_concept_columns("get(r.reasonCode, 0)", "reason"),
    )
    return _join_details(
        requests, _map_claims(entries, about="targets.prescription.position")
    )


def _map_claims(entries: DataFrame, about: str) -> DataFrame:
    return _select_resources(
        entries,
        "ExplanationOfBenefit",
        about=about,
        payer="targets.insurer.id",
        base_cost="get(r.item, 0).unitPrice.value",
        totalcost="get(r.total, 0).amount.value",
        payer_coverage="r.payment.amount.value",
    )


def _select_resources(
    entries: DataFrame, resource_type: str, **columns: str
) -> DataFrame:
    """Select resources of one type. ``columns`` are SQL expressions on the parsed resource ``r``."""
    filtered = entries.where(F.col("type") == resource_type)
    resource = F.parse_json("resource").try_cast(
        f"struct<{RESOURCE_SCHEMAS[resource_type]}>"
    )
    select_exprs = (f"{expr} AS `{name}`" for name, expr in columns.items())
    return filtered.withColumn("r", resource).selectExpr(
        *ENTRY_KEY, BATCH_COLUMN, *select_exprs
    )


def _join_details(resources: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each resource to its bundle's first ``details`` row whose ``about`` points to it."""
    detail_columns = details.drop(*ENTRY_KEY, BATCH_COLUMN, "about").columns
    first_details = (
        details.groupBy(SOURCE, "about")
        .agg(F.min_by(F.struct(*detail_columns), "position").alias("first"))
        .selectExpr(SOURCE, "about AS position", "first.*")
    )
    return skew_join(resources, first_details, ENTRY_KEY, "left")


def _address_columns() -> dict[str, str]:
    address = "get(r.address, 0)"
    return {
        "address": _join_non_null(f"{address}.line", r"\n"),
        "city": f"{address}.city",
        "state": f"{address}.state",
        "zip": f"{address}.postalCode",
        "lat": _extension(address, "geolocation", "latitude") + ".valueDecimal",
        "lon": _extension(address, "geolocation", "longitude") + ".valueDecimal",
    }


def _concept_columns(concept: str, prefix: str = "") -> dict[str, str]:
    return {
        f"{prefix}code": _code(concept),
        f"{prefix}description": _display_text(concept),
    }


def _code(concept: str) -> str:
    return f"get({concept}.coding, 0).code"


def _display_text(concept: str) -> str:
    return f"coalesce(get({concept}.coding, 0).display, {concept}.text)"


def _first_match(array: str, condition: str) -> str:
    return f"get(filter({array}, x -> {condition}), 0)"


def _join_non_null(array: str, separator: str) -> str:
    """Build SQL to concatenate an array's non-null strings; null if there are none."""
    return f"if(exists({array}, x -> x IS NOT NULL), array_join({array}, '{separator}'), NULL)"


def _extension(element: str, *names: str) -> str:
    """Build SQL to look up a nested extension, matching the last URL segment at each level."""
    for name in names:
        element = _first_match(
            f"{element}.extension", f"substring_index(x.url, '/', -1) = '{name}'"
        )
    return element


def _date_part(date_time: str) -> str:
    return f"left({date_time}, 10)"


def _map_code(code: str, mapping: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{key}' THEN '{value}'" for key, value in mapping.items())
    return f"CASE {code} {cases} ELSE {code} END"
