"""Pure-Python reference implementation of FHIR bundle flattening, used as a test oracle."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal

from chartlake.sources.fhir_mapping import ENCOUNTER_CLASSES, GENDERS


def at(element, path: str):
    """Return the value at a dotted path, taking the first item of every list."""
    for name in path.split("."):
        element = (element or {}).get(name)
        element = next(iter(element), None) if isinstance(element, list) else element
    return element


def first(element, name: str, predicate):
    return next(filter(predicate, (element or {}).get(name) or []), None)


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def extension(element, *names: str):
    for name in names:
        element = first(
            element, "extension", lambda x: f"/{x.get('url')}".endswith(f"/{name}")
        )
    return element


def join_non_null(parts, separator: str) -> str | None:
    non_null = [part for part in parts or [] if part is not None]
    return separator.join(non_null) if non_null else None


def concept_columns(concept, prefix: str = "") -> dict:
    description = coalesce(at(concept, "coding.display"), at(concept, "text"))
    return {
        f"{prefix}code": at(concept, "coding.code"),
        f"{prefix}description": description,
    }


def day(timestamp: str | None) -> str | None:
    return timestamp and timestamp[:10]


class Bundle:
    """A FHIR bundle parsed from JSON. Invalid input yields no resources."""

    def __init__(self, content: str | None):
        try:
            parsed = json.loads(content or "", parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            parsed = None
        self.is_sound = (
            isinstance(parsed, dict) and parsed.get("resourceType") == "Bundle"
        )
        entries = parsed.get("entry") or [] if self.is_sound else []
        self.entries = [entry for entry in entries if at(entry, "resource") is not None]

    def follow(self, resource, path: str) -> tuple[dict | None, str | None]:
        """Resolve a reference, returning the target resource (if found) and the referenced id."""
        reference = at(resource, f"{path}.reference")
        if reference is None:
            return None, None
        reference = re.sub("/_history/[^/]+$", "", reference)
        if reference.startswith("#"):
            target = first(
                resource, "contained", lambda x: x.get("id") == reference[1:]
            )
        else:
            by_url = [
                e["resource"] for e in self.entries if e.get("fullUrl") == reference
            ]
            key = reference.split("/")[-2:]
            by_id = [
                r
                for r in self.resources()
                if [r.get("resourceType"), r.get("id")] == key
            ]
            target = coalesce(*by_url, *by_id)
        return target, (
            re.split("[/:]", reference)[-1] if target is None else target.get("id")
        )

    def resources(self, resource_type: str | None = None) -> list[dict]:
        resources = (entry["resource"] for entry in self.entries)
        return [r for r in resources if resource_type in (None, r.get("resourceType"))]

    def about(self, resource, candidates: list[dict], path: str):
        return next(
            (r for r in candidates if self.follow(r, path)[0] is resource), None
        )

    def records(self) -> Iterator[tuple[str, dict]]:
        """Yield (entity name, record) pairs. Records may have fields outside the entity's schema."""
        eobs = self.resources("ExplanationOfBenefit")
        for r in self.resources("Patient"):
            yield "patients", self.common(r) | self.patient(r)
        for r in self.resources("Organization"):
            phone = at(
                first(r, "telecom", lambda x: x.get("system") == "phone"), "value"
            )
            amounts = {
                n: at(extension(r, n), "valueDecimal")
                for n in ("revenue", "utilization")
            }
            fields = {"name": r.get("name"), "phone": phone}
            yield "organizations", self.common(r) | amounts | fields
        for r in self.resources("Practitioner"):
            role = self.about(r, self.resources("PractitionerRole"), "practitioner")
            name_parts = [at(r, "name.given"), at(r, "name.family")]
            fields = {
                "name": coalesce(at(r, "name.text"), join_non_null(name_parts, " ")),
                "organization": self.follow(role, "organization")[1],
                "speciality": concept_columns(at(role, "specialty"))["description"],
            }
            yield "providers", self.common(r) | fields
        for r in self.resources("Encounter"):
            encounter_eobs = [eob for eob in eobs if eob.get("prescription") is None]
            fields = {
                "start": at(r, "period.start"),
                "stop": at(r, "period.end"),
                "organization": self.follow(r, "serviceProvider")[1],
                "provider": self.follow(r, "participant.individual")[1],
                "encounterclass": ENCOUNTER_CLASSES.get(
                    at(r, "class.code"), at(r, "class.code")
                ),
            }
            eob = self.about(r, encounter_eobs, "item.encounter")
            yield "encounters", self.common(r, eob) | concept_columns(
                at(r, "type")
            ) | fields
        for r in self.resources("Condition"):
            fields = {
                "start": day(r.get("onsetDateTime")),
                "stop": day(r.get("abatementDateTime")),
            }
            yield "conditions", self.common(r) | concept_columns(r.get("code")) | fields
        for r in self.resources("MedicationRequest"):
            referenced = at(self.follow(r, "medicationReference")[0], "code")
            refills = at(r, "dispenseRequest.numberOfRepeatsAllowed")
            fields = concept_columns(
                coalesce(r.get("medicationCodeableConcept"), referenced)
            ) | {
                "start": r.get("authoredOn"),
                "stop": at(r, "dispenseRequest.validityPeriod.end"),
                "dispenses": None if refills is None else refills + 1,
            }
            yield "medications", self.common(
                r, self.about(r, eobs, "prescription")
            ) | fields

    def common(self, r: dict, eob: dict | None = None) -> dict:
        address = at(r, "address") or {}
        price = at(eob, "item.unitPrice.value")
        total = at(eob, "total.amount.value")
        return concept_columns(at(r, "reasonCode"), "reason") | {
            "id": r.get("id"),
            "gender": GENDERS.get(r.get("gender"), r.get("gender")),
            "address": join_non_null(address.get("line"), "\n"),
            "city": address.get("city"),
            "state": address.get("state"),
            "county": address.get("district"),
            "zip": address.get("postalCode"),
            "lat": at(extension(address, "geolocation", "latitude"), "valueDecimal"),
            "lon": at(extension(address, "geolocation", "longitude"), "valueDecimal"),
            "patient": self.follow(r, "subject")[1],
            "encounter": self.follow(r, "encounter")[1],
            "payer": self.follow(eob, "insurer")[1],
            "payer_coverage": at(eob, "payment.amount.value"),
            **dict.fromkeys(["base_encounter_cost", "base_cost"], price),
            **dict.fromkeys(["total_claim_cost", "totalcost"], total),
        }

    def patient(self, r: dict) -> dict:
        def get_name(use: str | None):
            return first(r, "name", lambda x: x.get("use") == use)

        def get_identifier(code: str):
            return at(
                first(r, "identifier", lambda x: at(x, "type.coding.code") == code),
                "value",
            )

        parts = {
            "prefix": "prefix",
            "first": "given",
            "last": "family",
            "suffix": "suffix",
        }
        return {
            **{
                col: at(coalesce(get_name("official"), get_name(None)), p)
                for col, p in parts.items()
            },
            **{
                n: at(extension(r, n, "text"), "valueString")
                for n in ("race", "ethnicity")
            },
            "birthdate": r.get("birthDate"),
            "deathdate": day(r.get("deceasedDateTime")),
            "ssn": get_identifier("SS"),
            "drivers": get_identifier("DL"),
            "passport": get_identifier("PPN"),
            "maiden": at(get_name("maiden"), "family"),
            "marital": at(r, "maritalStatus.coding.code"),
            "birthplace": at(extension(r, "patient-birthPlace"), "valueAddress.text"),
            "healthcare_expenses": at(
                extension(r, "lifetime-expenses"), "valueDecimal"
            ),
            "healthcare_coverage": at(
                extension(r, "lifetime-coverage"), "valueDecimal"
            ),
        }
