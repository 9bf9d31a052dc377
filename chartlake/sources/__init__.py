"""Readers and writers for raw tables, persisted tables, plain files, CSV, ZIP and FHIR."""
