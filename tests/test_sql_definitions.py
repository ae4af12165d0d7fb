"""Test that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from emberline.plans.catalog import discover_jobs
from emberline.plans.definitions import load_sql_definitions
from emberline.schemas import TABLE_SCHEMAS
from tests.support.rows import to_rows, assert_same_rows


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return to_rows(connection.sql(load_sql_definitions()[name]).to_arrow_table())


@pytest.mark.parametrize("name", load_sql_definitions())
def test_job_matches_sql_definition(spark, fleet, name):
    expected = run_sql_definition(name, fleet.path)
    assert expected, "the recording should give this job something to find"
    assert_same_rows(discover_jobs()[name](spark, fleet.path), expected)


@pytest.mark.parametrize(
    "name", ["lookup_pressure", "session_average", "upsert_points"]
)
def test_job_matches_sql_definition_on_real_recording(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        discover_jobs()[name](spark, data_dir), run_sql_definition(name, data_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["lookup_pressure", "telemetry_hourly_wide", "temperature_pressure_correlation"],
)
def test_lookups_match_sql_definition_without_broadcast_joins(
    spark, fleet, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        discover_jobs()[name](spark, fleet.path), run_sql_definition(name, fleet.path)
    )
