"""Tests that stream enrichment leaves no uncompressed RDD checkpoints of its micro-batches."""

from pathlib import Path

from chartlake.streaming import queries, sql
from chartlake.workspace import new_scratch_folder
from tests.comparison import assert_same_rows, run_sql
from tests.traffic import NO_BROADCASTS


def test_micro_batches_are_merged_without_rdd_checkpoints(
    spark, awkward_dir, configure
):
    configure(NO_BROADCASTS)
    scratch_root = Path(new_scratch_folder(spark, "trial").removeprefix("file:")).parent
    existing_checkpoints = set(scratch_root.rglob("rdd-*"))
    enriched = queries.stream_encounter_enrichment(spark, awkward_dir)
    assert set(scratch_root.rglob("rdd-*")) <= existing_checkpoints
    assert_same_rows(enriched, run_sql(sql.STREAM_ENCOUNTER_ENRICHMENT, awkward_dir))
