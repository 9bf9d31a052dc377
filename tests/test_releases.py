"""Test the data dictionary and de-identified exports. All secrets are dummy test values."""

import hashlib
import hmac

from chartlake.entities import BATCH_COLUMN
from chartlake.models.queries import dim_patients_restricted
from chartlake.models.records import Records
from chartlake.plans import queries, sql
from chartlake.plans.dictionary import publish_dictionary
from chartlake.plans.research import export_extract
from chartlake.plans.warehouse import LAYERS, Warehouse
from tests.comparison import (
    STATEMENTS,
    assert_same_rows,
    sort_tuples,
    run_sql,
    sorted_rows,
)
from tests.tables import utc, write_tables


def test_data_dictionary_describes_all_model_columns(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    warehouse.refresh()
    entries = publish_dictionary(warehouse).toPandas().sort_values("position")
    assert set(entries.model) == set(LAYERS)
    for name, columns in entries.groupby("model"):
        assert (
            columns.description.is_unique
            and (columns.description.str.count(" ") > 2).all()
        )
        comments = [field.metadata["comment"] for field in spark.table(name).schema]
        assert comments == list(columns.description)
        if name in STATEMENTS:
            expected = run_sql(STATEMENTS[name], awkward_dir)
            assert list(columns.column_name) == expected.column_names
            assert list(columns.null_count) == [
                column.null_count for column in expected.columns
            ]
            assert set(columns.row_count) == {len(expected)}

    sources = dict(zip(entries.model, entries.source_tables))
    assert sources["age_group"] == ""
    assert (
        sources["fact_patient_conditions"]
        == "raw_conditions,raw_encounters,raw_patients"
    )
    assert ("dim_patients", "int_patients") in sorted_rows(
        warehouse.table("model_lineage").read()
    )


def test_research_extract_matches_reference_sql(spark, data_dirs):
    for data_dir in data_dirs:
        df = queries.export_research_extract(spark, data_dir)
        expected = run_sql(sql.RESEARCH_EVENTS_WITHOUT_TOKENS, data_dir)
        assert_same_rows(df.drop("patient_token", "encounter_token"), expected)


def test_extract_uses_hmac_tokens_and_suppresses_profiles_below_k(spark, tmp_path):
    def tokenize(message: str) -> str:
        return hmac.digest(
            hashlib.sha256(b"s3cret").digest(), message.encode(), "sha256"
        ).hex()

    batch = {BATCH_COLUMN: utc("2024-01-01")}
    births = {
        "a": "1980-01-01",
        "b": "1989-12-31",
        "c": "1990-01-01",
        "d": "",
        "": "1990-01-01",
    }
    data_dir = write_tables(
        tmp_path,
        raw_patients=[
            {"id": key, "birthdate": dob} | batch for key, dob in births.items()
        ],
        raw_encounters=[{"id": "a", "patient": "a", "start": "2020-05-01"} | batch],
        raw_conditions=[
            {"encounter": "", "patient": "c", "start": "2021-05-01"} | batch
        ],
    )
    extract = export_extract(
        Records.at(spark, data_dir), f"{tmp_path}/out", "s3cret", k=2
    )
    a, b, c = (tokenize(f"patient_id:{key}") for key in "abc")
    profiles = [(a, None, None, 1980), (b, None, None, 1980), (c, None, None, None)]
    assert (sorted_rows(extract.patients), extract.suppressed) == (
        sort_tuples(profiles),
        1,
    )
    assert sorted_rows(extract.events["encounters"]) == [
        (a, tokenize("encounter_id:a"), None, 2020)
    ]
    assert sorted_rows(extract.events["conditions"]) == [(c, None, None, 2021)]


def test_restricted_dimension_excludes_names_and_precise_locations(spark, empty_dir):
    pii_columns = {
        "prefix",
        "first_name",
        "suffix",
        "birthplace",
        "city",
        "zip_code",
        "lat",
    }
    assert pii_columns.isdisjoint(dim_patients_restricted(spark, empty_dir).columns)
