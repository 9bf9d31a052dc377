"""Tests that samples and sketches give exact counts and estimates within error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from chartlake.analytics import queries
from chartlake.models.sql import build_model_query
from chartlake.operators.ranking import sample_per_group
from tests.comparison import run_sql, sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def select(query: str, data_dir: str) -> list[tuple]:
    return sorted_rows(run_sql(build_model_query(query), data_dir))


def test_stratified_sample_has_up_to_100_current_encounters_per_class(spark, data_dir):
    columns = "encounter_id, encounter_class, patient_id, start_at"
    current_rows = select(f"SELECT {columns} FROM encounters", data_dir)
    class_sizes = Counter(row[1] for row in current_rows)
    sample = sorted_rows(queries.encounter_review_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert set(sample) <= {(*row, class_sizes[row[1]]) for row in current_rows}
    assert Counter(row[1] for row in sample) == {
        name: min(n, 100) for name, n in class_sizes.items()
    }


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(10_000).selectExpr("'all' AS kind", "string(id) AS id")
    first, second = (
        sorted_rows(sample_per_group(input_df, ["kind"], "id", 1000))
        for input_df in (df, df.repartition(7))
    )
    assert first == second
    assert all(
        65 < count < 135
        for count in Counter(int(row[1]) // 1000 for row in first).values()
    )


def test_approx_distinct_patients_are_within_error_bound(spark, data_dir):
    exact_rows = select(
        """SELECT organization_id, year(start_at), count(*), count(DISTINCT patient_id)
           FROM encounters WHERE patient_id != '' AND organization_id != '' AND start_at IS NOT NULL
           GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
        data_dir,
    )
    approx_rows = sorted_rows(queries.approx_distinct_patients(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_cost_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_rows = select(
        """SELECT encounter_class, year(start_at), count(*), list_sort(list(total_claim_cost))
           FROM encounters WHERE start_at IS NOT NULL AND total_claim_cost IS NOT NULL
           GROUP BY ALL""",
        data_dir,
    )
    approx_rows = sorted_rows(queries.approx_claim_cost_percentiles(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for row, (*_, count, costs) in zip(approx_rows, exact_rows):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(costs, estimate) + 1, bisect_right(costs, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )
