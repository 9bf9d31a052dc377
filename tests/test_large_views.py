"""Tests that counting or validating a view over a large table avoids unnecessary joins."""

from pyspark.sql import functions as F

from chartlake.models import marts
from tests.traffic import NO_BROADCASTS, get_final_plan


def test_first_encounter_join_is_pruned_when_gap_column_is_unused(spark, configure):
    configure(NO_BROADCASTS)
    encounters = spark.range(1000).selectExpr(
        "string(id) AS encounter_id",
        "string(id % 10) AS patient_id",
        "string(id % 5) AS organization_id",
        "string(id % 2) AS encounter_class",
        "timestamp_seconds(id) AS start_at",
    )
    facts = marts.encounter_fact(encounters)
    assert "Join" not in get_final_plan(facts.agg(F.count("encounter_id")))
    assert facts.agg(F.count("*"), F.count("days_between_encounters")).first() == (
        1000,
        990,
    )
