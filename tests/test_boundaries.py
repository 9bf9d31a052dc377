"""Boundary tests for report queries against manually computed expected rows."""

from datetime import date

import pytest

from chartlake.entities import BATCH_COLUMN
from tests.comparison import QUERIES, sort_tuples, sorted_rows
from tests.tables import utc, write_tables

MAY, JUNE, JULY = (utc(f"2024-0{month}-01") for month in (5, 6, 7))
ADULT = {"id": "p", "birthdate": "1980-01-01"}


@pytest.fixture
def expect(spark, tmp_path_factory):
    """Return a helper that runs a query on raw rows and asserts on selected output columns."""

    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        tables = {"patients": [ADULT]} | tables
        raw_tables = {
            f"raw_{e}": [{BATCH_COLUMN: MAY} | row for row in rows]
            for e, rows in tables.items()
        }
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path_factory.mktemp(query_name), **raw_tables)
        )
        assert sorted_rows(result_df.select(*columns.split())) == sort_tuples(expected)

    return assert_query_result


def visit(
    encounter_id: str, start: str, stop: str = "", **overrides: str | None
) -> dict:
    defaults = {"patient": "p", "organization": "o", "encounterclass": "inpatient"}
    return defaults | {"id": encounter_id, "start": start, "stop": stop} | overrides


def prescription(
    code: str, start: str, stop: str = "", **overrides: str | None
) -> dict:
    return {
        "patient": "p",
        "encounter": "e",
        "code": code,
        "start": start,
        "stop": stop,
    } | overrides


def test_readmission_includes_7_day_gap_and_early_return_excludes_8_day_gap(expect):
    encounters = [
        visit("first", "2024-01-01T12:00:00Z"),
        visit("tied with first", "2024-01-01T13:00:00+01:00"),
        visit("7 days", "2024-01-08T12:00:00.9Z", encounterclass="INPATIENT"),
        visit("7 days and a second", "2024-01-08T12:00:01Z"),
        visit("8 days less a second", "2024-01-09T11:59:59Z"),
        visit("8 days", "2024-01-09T12:00:00Z"),
    ]
    daily_counts = [
        (date(2024, 1, 1), 0, 2),
        (date(2024, 1, 8), 1, 2),
        (date(2024, 1, 9), 0, 2),
    ]
    columns = "start_date readmission_encounter_count encounter_count"
    expect("fact_encounter_readmissions", columns, daily_counts, encounters=encounters)
    early_returns = [("7 days",), ("7 days and a second",), ("8 days less a second",)]
    expect(
        "early_return_encounters", "encounter_id", early_returns, encounters=encounters
    )


def test_organization_key_matches_on_empty_but_not_null_and_lowest_id_breaks_ties(
    expect,
):
    encounters = [
        visit("b", "2024-01-01", organization=""),
        visit("a", "2024-01-01", organization=""),
        visit("c", "2024-01-03", organization=""),
        visit("d", "2024-01-11", organization=""),
        visit("x", "2024-01-01", organization=None),
        visit("y", "2024-01-03", organization=None),
    ]
    unmatched = [(enc_id, None, None) for enc_id in "abxy"]
    columns = "encounter_id past_encounter_id days_between_encounters"
    earliest_matches = [*unmatched, ("c", "a", 2.0), ("d", "a", 10.0)]
    expect("earliest_past_encounter", columns, earliest_matches, encounters=encounters)
    gaps = [
        *((enc_id, None, False) for enc_id in "abxy"),
        ("c", 2.0, True),
        ("d", 8.0, False),
    ]
    columns = "encounter_id days_since_previous is_readmission"
    expect("previous_encounter_gaps", columns, gaps, encounters=encounters)


def test_readmission_window_excludes_discharge_time_and_includes_720_hours(expect):
    admit_times = {
        "at discharge": "2024-01-02T00:00:00Z",
        "just after": "2024-01-02T00:00:00.000001Z",
        "720 hours": "2024-02-01T00:00:00Z",
        "too late": "2024-02-01T00:00:00.000001Z",
    }
    encounters = [
        visit(n, "2024-01-01", "2024-01-02", patient=n, organization=n)
        for n in admit_times
    ]
    encounters += [
        visit(f"{n} again", ts, "2024-03-01", patient=n)
        for n, ts in admit_times.items()
    ]
    expected = [*zip(admit_times, [1] * 4, [0, 1, 1, 0]), ("o", 4, 0)]
    columns = "organization_id stay_count readmitted_count"
    expect("inpatient_readmission_rates", columns, expected, encounters=encounters)


def test_census_includes_admission_and_discharge_dates_in_utc(expect):
    encounters = [
        visit("overnight", "2024-01-01T23:59:59Z", "2024-01-02T00:00:00Z"),
        visit("instant", "2024-01-01T20:00:00-05:00", "2024-01-02T01:00:00Z"),
        visit("open", "2024-01-01"),
        visit("backwards", "2024-01-02", "2024-01-01"),
    ]
    expected = [(date(2024, 1, 1), 1, 1, 0), (date(2024, 1, 2), 2, 1, 2)]
    columns = "census_date stay_count admissions discharges"
    expect("daily_inpatient_census", columns, expected, encounters=encounters)


def test_percentiles_use_nearest_rank_without_interpolation(expect):
    stop_times = [
        f"2024-01-01T{hour:02}:00:00" for hour in (0, 1, 1, 2, 3, 5, 8, 13, 20, 23)
    ]
    encounters = [
        visit(str(n), "2024-01-01", stop) for n, stop in enumerate(stop_times)
    ]
    encounters.append(visit("negative", "2024-01-02", "2024-01-01"))
    columns = "encounter_count mean_hours median_hours p90_hours"
    expect(
        "length_of_stay_percentiles",
        columns,
        [(10, 7.6, 3.0, 20.0)],
        encounters=encounters,
    )


def test_medication_episodes_split_only_on_gaps_over_30_days(expect):
    medications = [
        prescription("m", "2024-03-01", "2024-03-10"),
        prescription("m", "2024-03-05", "2024-03-01"),
        prescription("m", "2024-04-10"),
        prescription("m", "2024-05-12"),
    ]
    expected = [
        (date(2024, 3, 1), date(2024, 4, 10), 3, 11),
        (*[date(2024, 5, 12)] * 2, 1, 1),
    ]
    columns = "episode_start episode_end prescription_count covered_days"
    expect("medication_episodes", columns, expected, medications=medications)


def test_polypharmacy_requires_five_distinct_concurrent_medications(expect):
    medications = [prescription(code, "2024-01-01", "2024-01-10") for code in "abcd"]
    medications += [
        prescription("a", "2024-01-02"),
        prescription("e", "2024-01-09", "2024-01-20"),
    ]
    columns = "peak_load peak_date polypharmacy_days"
    expected = [(5, date(2024, 1, 9), 2)]
    expect("concurrent_medication_load", columns, expected, medications=medications)


def test_tied_totals_are_ranked_by_code_point_with_nulls_first(expect):
    dispense_counts = {
        "a": "2",
        "B": "2.0",
        "": "2",
        None: "2",
        "most": "3",
        "unknown": "n/a",
    }
    medications = [
        prescription(str(n), "2024-01-01", description=name, dispenses=count)
        for n, (name, count) in enumerate(dispense_counts.items())
    ]
    expected = list(enumerate(["most", None, "", "B", "a", "unknown"], 1))
    columns = "position medication_description"
    expect("top_medications", columns, expected, medications=medications)
    expect(
        "top_medications_per_age_group", columns, expected[:-1], medications=medications
    )


def test_null_and_empty_payers_group_separately_and_zero_cost_has_null_share(expect):
    claims = [(None, "10", "5"), ("", "4", "0"), ("", "-4", "1"), ("", "7", "n/a")]
    encounters = [
        visit(
            str(n),
            "2024-01-01",
            payer=payer,
            total_claim_cost=cost,
            payer_coverage=coverage,
        )
        for n, (payer, cost, coverage) in enumerate(claims)
    ]
    columns = "payer_id claim_count covered_share uncovered_count"
    expected = [(None, 1, 0.5, 0), ("", 2, None, 1)]
    expect("payer_coverage_by_year", columns, expected, encounters=encounters)


def test_detects_changes_from_null_to_empty_string_and_back(expect):
    cities = {MAY: None, JUNE: "", JULY: None, utc("2024-08-01"): None}
    patients = [
        ADULT | {"city": city, BATCH_COLUMN: batch} for batch, city in cities.items()
    ] * 2
    versions = [(1, None), (2, ""), (3, None)]
    expect(
        "patient_address_history", "version_number city", versions, patients=patients
    )
    columns = "row_count new_count changed_count unchanged_count"
    batch_counts = [(2, 1, 0, 0), (2, 0, 1, 0), (2, 0, 1, 0), (2, 0, 0, 1)]
    expect("batch_change_summary", columns, batch_counts, patients=patients)


def test_duplicate_prescriptions_match_on_parsed_timestamps_within_a_batch(expect):
    medications = [
        prescription("spelled twice", "2024-01-01"),
        prescription("spelled twice", "2024-01-01T01:00:00+01:00", dispenses="2"),
        prescription("spelled twice", "2024-01-01") | {BATCH_COLUMN: JUNE},
        prescription("malformed", "soon"),
        prescription("malformed", "later"),
        prescription("apart", "2024-01-01", encounter=None),
        prescription("apart", "2024-01-01", encounter=""),
    ]
    expected = [("spelled twice", 2), ("malformed", 2)]
    expect(
        "duplicate_prescriptions",
        "medication_code row_count",
        expected,
        medications=medications,
    )


def test_standard_description_ignores_blanks_and_breaks_ties_lexicographically(expect):
    descriptions = [("1", d) for d in ("b", "b", "B", "B", "", "", "")] + [
        ("2", None),
        ("", "x"),
    ]
    conditions = [
        {"encounter": str(n), "code": code, "description": description}
        for n, (code, description) in enumerate(descriptions)
    ]
    columns = "code description wording_count record_count"
    expected = [("1", "B", 2, 7), ("2", None, 0, 1)]
    expect("standard_code_descriptions", columns, expected, conditions=conditions)


def test_comorbidity_pair_requires_five_distinct_patients(expect):
    codes_by_patient = {
        "1": "abc",
        "2": "abc",
        "3": "abc",
        "4": "abcc",
        "5": "ab",
        "6": "a",
        "7": "d",
    }
    conditions = [
        {"patient": patient, "encounter": f"{patient}-{n}", "code": code}
        for patient, codes in (codes_by_patient | {"": "abc", "8": [""]}).items()
        for n, code in enumerate(codes)
    ]
    columns = "code_a code_b pair_patients patients_a patients_b lift"
    expect(
        "comorbidity_pairs",
        columns,
        [("a", "b", 5, 6, 5, 35 / 30)],
        conditions=conditions,
    )


def test_tied_patients_get_successive_percentiles_and_negative_cost_ranks_last(expect):
    costs = [
        ("a", "4"),
        ("a", "2"),
        ("b", "2"),
        ("c", "2"),
        ("d", "-2"),
        ("e", "?"),
        ("", "99"),
    ]
    encounters = [
        visit(str(n), "", patient=patient, total_claim_cost=cost)
        for n, (patient, cost) in enumerate(costs)
    ]
    expected = [(25, 1, 0.75), (50, 1, 1.0), (75, 1, 1.25), (100, 1, 1.0)]
    columns = "cost_percentile patient_count cumulative_share"
    expect("cost_concentration", columns, expected, encounters=encounters)


def test_foreign_key_counts_as_early_only_before_first_batch_of_parent_record(expect):
    patients = [ADULT, ADULT | {BATCH_COLUMN: JULY}, {"id": "late", BATCH_COLUMN: JUNE}]
    referenced_ids = ["p", "late", "P", "P", "", None]
    conditions = [
        {"code": str(n), "patient": patient} for n, patient in enumerate(referenced_ids)
    ]
    expected = [(6, 2, 2, 1, 1), (6, 6, 0, 0, 0), *[(0, 0, 0, 0, 0)] * 6]
    columns = "row_count blank_count orphan_count orphan_ids early_count"
    expect(
        "orphan_reference_report",
        columns,
        expected,
        patients=patients,
        conditions=conditions,
    )
