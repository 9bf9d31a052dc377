"""End-to-end CLI test, from archive ingestion to SQL query results."""

import pyarrow.parquet as pq

from chartlake.cli import main
from tests.tables import utc, write_tables, make_zip


def test_cli_runs_each_pipeline_stage(spark, tmp_path, capsys):
    members = {
        "csv/patients.csv": "Id,BIRTHDATE\np,1990-01-01\n",
        "csv/encounters.csv": "Id,START,PATIENT,TOTAL_CLAIM_COST\ne,2024-01-05T10:00:00Z,p,12.5\n",
    }
    archive = {"archive_id": 1, "feed": "site", "fetched_at": utc("2024-02-01")}
    write_tables(tmp_path, source_archives=[archive | {"content": make_zip(members)}])
    landing_dir, raw_dir, warehouse_dir = (
        f"{tmp_path}/{name}" for name in ("landing", "raw", "warehouse")
    )
    query = "SELECT double(total_claim_cost) AS cost FROM fact_encounters_by_month"

    for command in (
        ["land", f"{tmp_path}/source_archives.parquet", landing_dir],
        [
            "convert",
            landing_dir,
            raw_dir,
            f"{tmp_path}/ledger",
            "--entities",
            "patients,encounters",
        ],
        ["refresh", raw_dir, warehouse_dir],
        ["repair", raw_dir, warehouse_dir],
        ["sql", raw_dir, warehouse_dir, query, "--output", f"{tmp_path}/answer"],
        ["query", "encounter_date_range", raw_dir],
    ):
        assert main(command, spark) == 0
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"cost": 12.5}]
    assert "2024-01-05" in capsys.readouterr().out
    assert main(["check", raw_dir, warehouse_dir], spark) == 1
