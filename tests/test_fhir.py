"""Tests for flattening FHIR bundles. The patient and their identifiers are synthetic."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from chartlake.cli import main
from chartlake.entities import ENCOUNTERS, MEDICATIONS, PATIENTS, FieldType, get_entity
from chartlake.ingest.bundles import (
    UNREADABLE_BUNDLES,
    ingest_bundles,
    read_bundles,
    records_as_json,
)
from chartlake.ingest.queries import ingest_fhir_bundles
from chartlake.sources.deliveries import BUNDLE_SCHEMA
from chartlake.sources.raw import RawTables
from tests.comparison import sorted_rows
from tests.fhir_by_hand import Bundle
from tests.tables import read_table, utc, write_folder

DEFINITIONS = "http://hl7.org/fhir/StructureDefinition"


def concept(code: str, display: str | None = None) -> dict:
    return {"coding": [{"system": "urn:example", "code": code, "display": display}]}


def link(reference: str) -> dict:
    return {"reference": reference}


GEOLOCATION = [
    {"url": "latitude", "valueDecimal": 42.25},
    {"url": "longitude", "valueDecimal": -71.5},
]
RESOURCES = {
    "p1": {
        "resourceType": "Patient",
        "identifier": [
            {"value": "local"},
            {"type": concept("SS"), "value": "999-00-0001"},
        ],
        "name": [
            {"use": "maiden", "family": "Old"},
            {
                "use": "official",
                "family": "Doe",
                "given": ["Jo", "Ann"],
                "prefix": ["Dr."],
            },
        ],
        "gender": "female",
        "birthDate": "1980-05-31",
        "deceasedDateTime": "2024-02-01T23:10:00-05:00",
        "address": [
            {
                "line": ["1 Elm Row", "Unit 2"],
                "postalCode": "01234",
                "extension": [
                    {"url": f"{DEFINITIONS}/geolocation", "extension": GEOLOCATION}
                ],
            }
        ],
    },
    "o1": {
        "resourceType": "Organization",
        "name": "Clinic",
        "telecom": [
            {"system": "fax", "value": "1"},
            {"system": "phone", "value": "555-0100"},
        ],
    },
    "d1": {
        "resourceType": "Practitioner",
        "name": [{"family": "Roe", "given": ["Sam"]}],
    },
    "r1": {
        "resourceType": "PractitionerRole",
        "practitioner": link("Practitioner/d1"),
        "organization": link("https://example.org/fhir/Organization/o1"),
        "specialty": [concept("1", "General Practice")],
    },
    "e1": {
        "resourceType": "Encounter",
        "class": {"code": "IMP"},
        "type": [concept("7", "Admission")],
        "subject": link("urn:uuid:p1"),
        "participant": [{"individual": link("Practitioner/d1")}],
        "serviceProvider": link("urn:uuid:o1"),
        "period": {"start": "2024-01-30T10:00:00-05:00"},
    },
    "b1": {
        "resourceType": "ExplanationOfBenefit",
        "item": [{"encounter": [link("urn:uuid:e1")]}],
        "total": [{"amount": {"value": 1200.5, "currency": "USD"}}],
    },
    "c1": {
        "resourceType": "Condition",
        "code": {"coding": [{"code": "8"}], "text": "Fever (finding)"},
        "encounter": link("urn:uuid:e1"),
        "onsetDateTime": "2024-01-30T10:00:00-05:00",
    },
    "m1": {
        "resourceType": "MedicationRequest",
        "medicationCodeableConcept": concept("9", "Tablet"),
        "authoredOn": "2024-01-30",
        "dispenseRequest": {"numberOfRepeatsAllowed": 2},
    },
    "b2": {
        "resourceType": "ExplanationOfBenefit",
        "prescription": link("urn:uuid:m1"),
        "item": [{"encounter": [link("urn:uuid:e1")]}],
        "total": [{"amount": {"value": 9999}}],
    },
    "x1": {"resourceType": "Observation", "code": concept("5")},
}
EXPECTED = {
    "conditions": "encounter=e1|code=8|description=Fever (finding)|start=2024-01-30",
    "encounters": "id=e1|start=2024-01-30T10:00:00-05:00|patient=p1|organization=o1|provider=d1"
    "|encounterclass=inpatient|code=7|description=Admission|total_claim_cost=1200.5",
    "medications": "code=9|description=Tablet|dispenses=3|totalcost=9999|start=2024-01-30",
    "organizations": "id=o1|name=Clinic|phone=555-0100",
    "patients": "id=p1|birthdate=1980-05-31|deathdate=2024-02-01|ssn=999-00-0001|prefix=Dr."
    "|first=Jo|last=Doe|maiden=Old|gender=F|address=1 Elm Row\nUnit 2"
    "|zip=01234|lat=42.25|lon=-71.5",
    "providers": "id=d1|organization=o1|name=Sam Roe|speciality=General Practice",
}


@pytest.mark.parametrize("one_per_file", [False, True])
def test_flattens_bundle_into_six_records_idempotently(
    spark, tmp_path, caplog, one_per_file
):
    entries = [
        {
            "fullUrl": f"urn:uuid:{resource_id}",
            "resource": resource | {"id": resource_id},
        }
        for resource_id, resource in RESOURCES.items()
    ]
    bundle = {
        "resourceType": "Bundle",
        "timestamp": "2024-03-01T03:00:00+01:00",
        "entry": entries,
    }
    files = {
        "sound.json": json.dumps(bundle, indent=2 if one_per_file else None),
        "cut_off.json": json.dumps(bundle)[:-20],
        "undated.json": json.dumps(bundle | {"timestamp": None}),
        "hollow.json": json.dumps(bundle | {"entry": []}),
    }
    bundles = read_bundles(spark, write_folder(tmp_path / "in", files), one_per_file)
    raw = RawTables(spark, str(tmp_path / "raw"))
    for _ in range(2):
        ingest_bundles(bundles, raw)
        records = sorted_rows(records_as_json(raw))
        actual = [
            (entity, "|".join(map("=".join, json.loads(record).items())))
            for entity, _, record in records
        ]
        assert actual == list(EXPECTED.items())
        assert {batch for _, batch, _ in records} == {
            utc("2024-03-01 02:00").replace(tzinfo=None)
        }
    assert "2 unreadable bundles" in caplog.text


def test_bundles_without_timestamp_use_batch_option(spark, tmp_path):
    bundle = {"resourceType": "Bundle", "entry": [{"resource": RESOURCES["o1"]}]}
    input_dir = write_folder(tmp_path / "in", {"a.json": json.dumps(bundle)})
    raw_dir = f"{tmp_path}/raw"
    assert (
        main(["fhir", input_dir, raw_dir, "--batch", "2024-07-01T02:00:00Z"], spark)
        == 0
    )
    ((entity, batch, _),) = sorted_rows(records_as_json(RawTables(spark, raw_dir)))
    assert (entity, str(batch)) == ("organizations", "2024-07-01 02:00:00")


def load(spark, raw: RawTables, contents: dict[int, list[dict] | str | None]) -> None:
    """Ingest one batch of bundles, given as raw text or entry lists keyed by bundle ID."""
    payloads = (
        (
            json.dumps({"resourceType": "Bundle", "entry": content})
            if isinstance(content, list)
            else content
        )
        for content in contents.values()
    )
    rows = [
        (bundle_id, "feed", utc("2024-01-01"), payload)
        for bundle_id, payload in zip(contents, payloads)
    ]
    ingest_bundles(spark.createDataFrame(rows, BUNDLE_SCHEMA), raw)


def entry(resource_type: str, url: str | None = None, **elements) -> dict:
    return {"fullUrl": url, "resource": {"resourceType": resource_type, **elements}}


def test_keeps_all_deliveries_in_same_batch_and_reports_unreadable_bundles(
    spark, tmp_path
):
    raw = RawTables(spark, f"{tmp_path}/raw")
    landing_dir = write_folder(
        tmp_path / "in", {"site/2024-01-01T00:00:00Z/patients.csv": "id\ncsv\n"}
    )
    main(["convert", landing_dir, raw.root, f"{tmp_path}/ledger"], spark)
    valid = '{"resourceType": "Bundle"}'
    malformed = [
        None,
        "",
        "null",
        f"[{valid}]",
        f"{valid} x",
        f"{valid},{valid}",
        valid[:-1],
        "{}",
    ]
    load(spark, raw, {1: [entry("Patient", id="a")]})
    for _ in range(2):
        valid_bundles = {
            1: [entry("Patient", id="a")],
            2: [entry("Patient", id="b")],
            3: valid,
        }
        load(spark, raw, valid_bundles | dict(enumerate(malformed, 10)))
    assert sorted_rows(raw.read(PATIENTS).select("id")) == [("a",), ("b",), ("csv",)]
    unreadable_ids = [
        name.split("#")[0]
        for (name,) in raw.findings.read(UNREADABLE_BUNDLES).collect()
    ]
    assert sorted(map(int, unreadable_ids)) == list(range(10, 18))


def test_references_are_resolved_within_their_bundle(spark, tmp_path):
    expected_ids = {
        "urn:uuid:aaa": "p1",
        "Patient/p1/_history/2": "p1",
        "https://example.org/Patient/p2": "p1 again",
        "urn:uuid:nameless": None,
        "urn:uuid:elsewhere": "elsewhere",
    }
    contained = [
        {"resourceType": "Medication", "id": "m", "code": concept("2", "Inside")}
    ]
    entries = [
        *(
            entry("Encounter", id=reference, subject=link(reference))
            for reference in expected_ids
        ),
        entry("Patient", id="p2", name="of the wrong JSON type"),
        entry("Patient", "urn:uuid:aaa", id="p1"),
        entry("Patient", "urn:uuid:aaa", id="comes second"),
        entry("Patient", "https://example.org/Patient/p2", id="p1 again"),
        entry("Patient", "urn:uuid:nameless"),
        entry("Medication", "urn:uuid:m", id="m", code=concept("1", "Beside")),
        entry("MedicationRequest", medicationReference=link("Medication/m")),
        entry("MedicationRequest", medicationReference=link("#m"), contained=contained),
    ]
    raw = RawTables(spark, str(tmp_path))
    load(
        spark,
        raw,
        {1: entries, 2: [entry("Patient", "urn:uuid:elsewhere", id="other bundle")]},
    )
    assert dict(raw.read(ENCOUNTERS).select("id", "patient").collect()) == expected_ids
    medications = raw.read(MEDICATIONS).select("code", "description")
    assert sorted_rows(medications) == [("1", "Beside"), ("2", "Inside")]


def test_sample_bundles_match_reference_implementation(spark, sample_dir):
    def normalize_record(entity_name: str, batch, record: dict) -> tuple:
        values = (
            (field, record.get(field.raw)) for field in get_entity(entity_name).fields
        )
        typed = (
            v if v is None or f.kind is not FieldType.NUMBER else Decimal(v)
            for f, v in values
        )
        return entity_name, batch.replace(tzinfo=None), *typed

    expected = Counter(
        normalize_record(name, row["fetched_at"], record)
        for row in read_table(sample_dir, "fhir_bundles")
        for name, record in Bundle(row["content"]).records()
    )
    rows = sorted_rows(ingest_fhir_bundles(spark, sample_dir))
    actual = Counter(
        normalize_record(name, batch, json.loads(record))
        for name, batch, record in rows
    )
    assert len(expected) > 1000
    assert list((actual - expected) + (expected - actual))[:6] == []
