"""Tests that building and validating large models shuffles full rows only for duplicate keys."""

from chartlake.operators.versions import (
    latest_per_key,
    find_duplicate_keys,
    sieved_latest_per_key,
)
from tests.comparison import assert_same_rows
from tests.traffic import NO_BROADCASTS, measure_shuffle_bytes, make_wide_rows


def test_single_version_records_are_not_shuffled(spark, configure):
    configure(NO_BROADCASTS)
    df = make_wide_rows(spark, 0, 4000).union(make_wide_rows(spark, 0, 20, version=2))
    latest = sieved_latest_per_key(df, ["k"], ["version"])
    assert 0 < measure_shuffle_bytes(latest) < 500_000
    assert_same_rows(latest, latest_per_key(df, ["k"], ["version"]))


def test_duplicate_key_check_shuffles_only_hashes_for_unique_keys(spark, configure):
    configure(NO_BROADCASTS)
    duplicates = make_wide_rows(spark, 0, 20)
    duplicate_keys = find_duplicate_keys(
        make_wide_rows(spark, 0, 4000).union(duplicates), ["k", "v"]
    )
    assert 0 < measure_shuffle_bytes(duplicate_keys) < 500_000
    assert_same_rows(duplicate_keys, duplicates.selectExpr("k", "v", "2L AS row_count"))
