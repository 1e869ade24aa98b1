"""Test the command-line interface."""

import json
import re
import shutil
from pathlib import Path

import pytest

from tallyloom.cli import main, discover_queries
from tallyloom.plans.identity.duckdb_sql import IDENTITY_MAP
from tallyloom.plans.patterns.duckdb_sql import FIRST_INTEREST
from tallyloom.sources.tables import Table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def invoke_cli(*args: str, source: str = awkward_dir) -> int:
        return main(
            [*args, "--source", source, "--target", f"{tmp_path}/target"], spark
        )

    return invoke_cli


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "onboarding_mart: Build, test and store the mart" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        discover_queries()
    )


def test_query_writes_result_to_target(spark, run, awkward_dir, tmp_path):
    assert run("query", "first_interest") == 0
    assert_same_rows(
        Table(spark, f"{tmp_path}/target").read(), run_sql(awkward_dir, FIRST_INTEREST)
    )


def test_strict_mode_fails_on_duplicate_dimension_rows(run, capsys):
    assert run("onboarding", "--open-hour", "8", "--strict") == 1
    assert "stg__business_calendar" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("as_of", "status"), [([], 1), (["--as-of", "2019-01-01T00:00+02:00"], 0)]
)
def test_freshness_as_of_defaults_to_now(spark, awkward_dir, as_of, status):
    assert (
        main(["freshness", "--source", awkward_dir, "--strict", *as_of], spark)
        == status
    )


def test_loads_bot_list_from_file(spark, run, tmp_path):
    (tmp_path / "bots.txt").write_text("Browser\n\n")
    assert (
        run("web", "--bot-list", f"{tmp_path}/bots.txt", "--engaged-when", "true") == 0
    )
    sessions = Table(spark, f"{tmp_path}/target/sessions").read()
    assert 0 < sessions.count() == sessions.filter("user_engaged").count() < 20


@pytest.mark.parametrize(("severity", "status"), [("warning", 0), ("failure", 1)])
def test_validate_exits_nonzero_only_for_failure_severity(
    run, tmp_path, severity, status
):
    check = {
        "name": "known",
        "type": "foreign_key",
        "column": "opportunity_id",
        "parent": "dim_opportunity",
    }
    suites_path = tmp_path / "suites.json"
    suites_path.write_text(
        json.dumps(
            [
                {
                    "table": "onboarding_applications",
                    "severity": severity,
                    "checks": [check],
                }
            ]
        )
    )
    assert run("validate", "--suites", str(suites_path)) == status


def test_stream_processes_available_data_and_terminates(
    spark, run, awkward_dir, tmp_path
):
    (tmp_path / "web_events.parquet").mkdir()
    shutil.copy(f"{awkward_dir}/web_events.parquet", tmp_path / "web_events.parquet")
    assert run("stream", "identity_map", source=str(tmp_path)) == 0
    assert_same_rows(
        Table(spark, f"{tmp_path}/target/identity_map").read(),
        run_sql(awkward_dir, IDENTITY_MAP),
    )
