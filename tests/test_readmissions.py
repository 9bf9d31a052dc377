"""Test readmission report properties that unordered row comparisons do not cover."""

from chartlake.analytics import queries
from chartlake.entities import ENCOUNTERS
from chartlake.models import marts
from chartlake.models.records import Records


def test_past_encounters_are_sorted_by_patient_desc_then_start(spark, awkward_dir):
    result = queries.earliest_past_encounter(spark, awkward_dir).toArrow()
    assert result == result.sort_by(
        [("patient_id", "descending"), ("start_at", "ascending")]
    )


def test_gap_to_previous_encounter_never_exceeds_gap_to_earliest(spark, awkward_dir):
    encounters = Records.at(spark, awkward_dir).model(ENCOUNTERS)
    earliest, previous = (
        {row.encounter_id: row.days_between_encounters for row in fact.collect()}
        for fact in (
            marts.encounter_fact(encounters),
            marts.encounter_fact(encounters, "previous"),
        )
    )
    assert earliest != previous
    for encounter_id, days in earliest.items():
        assert (
            previous[encounter_id] is None
            if days is None
            else previous[encounter_id] <= days
        )
