"""Unit tests for column expressions."""

import hashlib
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartlake.entities import get_entity, parse_entity_names
from chartlake.functions import parsing, paths, text, times
from chartlake.functions.age_bands import band_id, band_labels


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression(expression, cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"x": list(cases)})).repartition(1)
        assert dict(df.select("x", expression(F.col("x"))).collect()) == cases

    return assert_expression


def test_parse_date_accepts_only_valid_iso_dates(check):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2020",
        "2023-02-29",
        "0000-01-01",
        "2020-1-1",
        " 2020-01-01",
        "2020-01-01\n",
        "",
        None,
    ]
    invalid += ["2020-01-01T00:00:00Z", "٢٠٢٠-01-01"]
    cases = dict(zip(valid, valid)) | dict.fromkeys(invalid)
    check(lambda x: parsing.parse_date(x).cast("string"), cases)


def test_parse_time_normalizes_to_utc(check):
    invalid = [
        "2024-03-10T24:00:00Z",
        "2024-03-10T23:59:60Z",
        "2024-03-10T10:00Z",
        "2024-03-10Z",
    ]
    invalid += [
        "2024-03-10T10:60:00",
        "2024-13-01T00:00:00Z",
        "2024-03-00",
        "0000-01-01",
        "2024",
    ]
    invalid += [
        "2024-03-10T10:00:00+14:01",
        "2024-03-10T10:00:00.1234567",
        "2024-02-30T10:00:00Z",
    ]
    invalid += [
        "2024-03-10t10:00:00z",
        "2024-03-10T10:00:00 Z",
        "2024-03-10T10:00:00Z\n",
        "",
        None,
    ]
    cases = {
        "2024-03-10": "2024-03-10T00:00:00Z",
        "2024-03-10 02:30:00": "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.120Z": "2024-03-10T02:30:00.12Z",
        "2024-03-10T02:30:00+14:00": "2024-03-09T12:30:00Z",
        "2024-12-31T22:30:00-03:30": "2025-01-01T02:00:00Z",
        "2024-03-10T02:30:00-00:00": "2024-03-10T02:30:00Z",
        "0001-01-01T00:00:00.000001": "0001-01-01T00:00:00.000001Z",
    }
    check(
        lambda x: times.format_instant(parsing.parse_time(x)),
        cases | dict.fromkeys(invalid),
    )


def test_parse_batch_timestamp_accepts_only_canonical_format(check):
    valid = ["2023-01-01T12:00:00Z", "2023-12-31T23:59:59Z"]
    invalid = [
        "2023-01-01T24:00:00Z",
        "2023-01-01T12:00:00",
        "2023-01-01 12:00:00Z",
        "invalid",
    ]
    invalid += [
        "2023-02-30T00:00:00Z",
        "2023-01-01T12:00:00.5Z",
        "2023-01-01T12:00:00+00:00",
    ]
    cases = dict(zip(valid, valid)) | dict.fromkeys(invalid)
    check(
        lambda x: times.format_batch_timestamp(parsing.parse_batch_timestamp(x)), cases
    )


def test_parse_number_edge_cases(check):
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1,204.50",
        "$5",
        "1d",
        "0x1",
        ".",
        "1e",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    invalid += [
        "1e29",
        "9" * 29 + ".9999999995",
        "1e999999999999",
        "1.2.3",
        "..",
        "1.2.3e-9999999",
    ]
    cases = {
        " 1.50 ": Decimal("1.5"),
        "+.5e1": Decimal(5),
        "5.": Decimal(5),
        "0.0000000005": Decimal("1e-9"),
        "-0.0000000005": Decimal("-1e-9"),
        "0.00000000049": Decimal(0),
        "9" * 29 + ".999999999": Decimal("9" * 29 + ".999999999"),
        "0" * 50 + "1": Decimal(1),
        "1e0000000002": Decimal(100),
        "0e99": Decimal(0),
        "1e-999999999999": Decimal(0),
    }
    check(parsing.parse_number, cases | dict.fromkeys(invalid))


def test_parse_number_matches_python_decimal_on_random_inputs(check):
    rng = random.Random(1)
    decimal_context = Context(prec=200, rounding=ROUND_HALF_UP)

    def generate_digits() -> str:
        return "".join(rng.choices("0459", k=rng.randint(1, 25)))

    cases = {}
    for _ in range(500):
        number = f"{rng.choice('+- ')}{generate_digits()}.{generate_digits()}e{rng.randint(-30, 15)}"
        value = Decimal(number).quantize(Decimal("1e-9"), context=decimal_context)
        cases[number] = value if value.copy_abs() < 10**29 else None
    check(parsing.parse_number, cases)


def test_utc_date_truncates_timestamp_in_utc(check):
    cases = {
        "2024-03-10T00:00:00Z": "2024-03-10",
        "1969-12-31T23:59:59.9Z": "1969-12-31",
    }
    check(lambda x: times.utc_date(parsing.parse_time(x)).cast("string"), cases)


def test_age_in_years_counts_month_boundaries(check):
    birth_date = F.lit("2000-01-31").cast("date")
    cases = {
        "2000-01-01": 0,
        "2000-02-01": 1 / 12,
        "2001-01-01": 1,
        "1999-12-31": -1 / 12,
    }
    check(lambda x: times.age_in_years(birth_date, x.cast("date")), cases)


def test_seconds_between_counts_second_boundaries(check):
    start = parsing.parse_time(F.lit("2024-01-01T00:00:00.9Z"))
    cases = {
        "2024-01-01T00:00:01.1Z": 1,
        "2024-01-01T00:00:00.1Z": 0,
        "2023-12-31T23:59:59.9Z": -1,
    }
    check(lambda x: times.seconds_between(start, parsing.parse_time(x)), cases)


def test_age_band_upper_bound_is_inclusive(check):
    cases = {
        0.0: "infant",
        1.0: "infant",
        1.01: "toddler",
        65.0: "middle_age",
        120.0: "senior",
    }
    cases |= {
        -0.001: "invalid",
        -998.9: "invalid",
        -999.0: None,
        120.01: None,
        None: None,
    }
    check(lambda x: band_labels(band_id(x))["age_group_name"], cases)


def test_class_labels(check):
    cases = {
        "URGENT CARE": "Urgent Care",
        "urgent-care": "Urgent-Care",
        "day_case": "Day_Case",
        " a  b\tc- d--e ": " A  B\tC- D--E ",
        "o'neil=x`y": "O'neil=x`y",
        "1st été x": "1st Été x",
        "a\u00a0b\u2013c\x0bd": "A\u00a0b\u2013c\x0bD",
        "": "",
        None: None,
    }
    check(text.class_label, cases)


def test_descriptions_split_into_type_and_text(check):
    cases = {
        "Foo (bar) baz (disorder)": ["bar", "Foo baz"],
        "Foo (x) y": ["", "Foo (x) y"],
        "Foo ()": [None, "Foo"],
        "Foo () (b)": ["b", "Foo"],
        "\tFoo (a (b))": ["a (b", "Foo)"],
        " Foo ": ["", " Foo "],
        None: ["", None],
    }
    check(lambda x: F.array(text.description_type(x), text.description_text(x)), cases)


def test_surrogate_keys_are_unique_for_distinct_value_pairs(spark):
    values = [None, "", ",", "a", "a,", ",a", '"', '""', '","', '",']
    pairs = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    keys = {
        row[0] for row in pairs.select(text.surrogate_key(pairs.a, pairs.b)).collect()
    }
    assert len(keys) == len(values) ** 2
    assert all(len(key) == 32 for key in keys)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_surrogate_key_is_independent_of_ansi_mode(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = hashlib.md5(b'"0.000000000"').hexdigest()
    check(
        lambda x: text.surrogate_key(parsing.parse_number(x)),
        {"0": expected, "-0.0": expected},
    )


def test_entity_names(check):
    cases = {
        "/path/to/Patients.csv": "patients",
        "observations.CSV": "observations",
        "a.b/manifest": "manifest",
        "patients.backup.csv": "patients.backup",
        ".csv": ".csv",
        "..csv": "..csv",
        ".patients.csv": ".patients",
        "patients.": "patients",
    }
    check(paths.entity_name, cases)


def test_expected_entities_are_trimmed_and_lowercased():
    assert parse_entity_names("PATIENTS, Encounters ,") == ["encounters", "patients"]


def test_get_entity_rejects_unknown_entity():
    with pytest.raises(ValueError, match="invoices"):
        get_entity("invoices")
