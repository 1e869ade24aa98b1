"""Test onboarding jobs: a worked example, incremental updates and recovery from interrupted runs."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from tallyloom.functions.business_time import WorkingHours
from tallyloom.plans.onboarding import duckdb_sql, jobs, models, reports
from tallyloom.plans.onboarding.sources import OnboardingSources
from tallyloom.sources.tables import Table
from tests.support import (
    Interrupted,
    assert_same_rows,
    killed_before_commit,
    build_raw_df,
    to_sorted_rows,
    run_sql,
)

FRIDAY = datetime(2020, 3, 6, 16, 30)
LOADED_AT = datetime(2020, 4, 1)
NEXT_LOADED_AT = LOADED_AT + timedelta(days=1)


def make_status_change(
    application_id: int,
    status: str,
    offset_hours: float | None,
    loaded_at: datetime = FRIDAY,
    **overrides,
) -> dict:
    modified_at = (
        None if offset_hours is None else FRIDAY + timedelta(hours=offset_hours)
    )
    timestamps = {
        "created_at": FRIDAY,
        "modified_at": modified_at,
        "loaded_at": loaded_at,
    }
    return {
        "application_id": application_id,
        "status": status,
        **timestamps,
        **overrides,
    }


@pytest.fixture
def raw():
    """Return source rows for three synthetic applications, of which only the first is completed."""
    return {
        "onboarding_applications": [
            make_status_change(
                1,
                "new",
                None,
                opportunity_id=7,
                country="AVA",
                merchant_name="Old name",
            ),
            make_status_change(1, "on_hold", 1),
            make_status_change(1, "in_progress", 66, final_reviewer_id=3),
            make_status_change(1, "completed", 90, merchant_account_id=5),
            make_status_change(2, "new", None),
            make_status_change(3, "new", None, LOADED_AT),
        ],
        "dim_opportunity": [
            {
                "opportunity_id": 7,
                "created_at": FRIDAY - timedelta(days=1),
                "loaded_at": LOADED_AT,
            }
        ],
        "dim_merchant": [
            {
                "merchant_account_id": 5,
                "merchant_name": "Name",
                "merchant_created_at": datetime(2020, 3, 11, 9),
                "loaded_at": LOADED_AT,
            }
        ],
        "dim_country": [
            {
                "country_key": 1,
                "country_iso3_code": "AVA",
                "region": "North",
                "loaded_at": LOADED_AT,
            }
        ],
        "dim_user": [{"user_id": 3, "user_name": "Sam", "loaded_at": LOADED_AT}],
    }


def build_onboarding_sources(spark, raw) -> OnboardingSources:
    return OnboardingSources(
        **{name: build_raw_df(spark, name, rows) for name, rows in raw.items()}
    )


def test_mart_matches_hand_computed_values(spark, raw):
    row = (
        models.mart(build_onboarding_sources(spark, raw))
        .filter("application_id = 1")
        .first()
        .asDict()
    )
    expected = {
        "application_created_month": date(2020, 3, 1),
        "current_status": "completed",
        "merchant_name": "Name",
        "region": "North",
        "final_reviewer_name": "Sam",
        "opportunity_created_to_application_hours": 24,
        "opportunity_created_to_application_biz_hours": 10,
        "application_to_initial_review_hours": 1,
        "application_to_modified_biz_hours": 2,
        "days_to_onboard": 5,
        "business_days_to_onboard": 4,
        "biz_hours_to_initial_review": 4,
        "biz_days_to_first_completed": 3,
    }
    assert {name: row[name] for name in expected} == expected


def test_incremental_updates_match_full_rebuild(spark, raw, tmp_path):
    table = Table(spark, str(tmp_path), jobs.MART_PARTITION_COLUMN)

    def update_and_verify(**options) -> list[int]:
        """Update the mart, assert that it matches a full rebuild, and return the rebuilt application IDs."""
        with patch.object(
            jobs, "mart_with_keys", wraps=jobs.mart_with_keys
        ) as build_spy:
            jobs.update_mart(table, build_onboarding_sources(spark, raw), **options)
        assert_same_rows(
            table.read(),
            models.mart(
                build_onboarding_sources(spark, raw),
                options.get("hours", WorkingHours()),
            ),
        )
        return sorted(
            {
                key
                for call in build_spy.call_args_list
                for (key,) in to_sorted_rows(call.args[0].log, "application_id")
            }
        )

    assert update_and_verify() == [1, 2, 3]
    assert update_and_verify() == []

    raw["onboarding_applications"].append(make_status_change(4, "new", None, LOADED_AT))
    assert update_and_verify() == [3, 4]

    raw["onboarding_applications"].append(
        make_status_change(1, "in_progress", 0.5, NEXT_LOADED_AT)
    )
    assert update_and_verify() == [1]

    raw["dim_merchant"][0].update(merchant_name="New name", loaded_at=NEXT_LOADED_AT)
    assert update_and_verify() == [1]

    raw["onboarding_applications"].append(
        make_status_change(2, "rejected", 2, LOADED_AT)
    )
    assert update_and_verify() == [2, 3, 4]

    raw["dim_merchant"][0].update(merchant_name="Renamed without a new stamp")
    assert update_and_verify(lookback=timedelta(hours=1)) == [1]

    raw["dim_country"][0].update(region="South", loaded_at=NEXT_LOADED_AT)
    assert update_and_verify() == [1, 2, 3, 4]
    assert update_and_verify(hours=WorkingHours(8, 20)) == [1, 2, 3, 4]


def test_same_status_update_does_not_reset_time_in_status(spark):
    # In progress from Monday 09:00, edited on Friday at 16:00 and completed at 17:00.
    change_log = [
        make_status_change(1, "in_progress", 64.5),
        make_status_change(1, "in_progress", 167.5),
        make_status_change(1, "completed", 168.5),
    ]
    transitions = reports.transitions(
        build_raw_df(spark, "onboarding_applications", change_log)
    )
    assert to_sorted_rows(transitions) == [("in_progress", "completed", 1, 1, 45)]


def test_interrupted_project_run_can_be_retried(spark, awkward_dir, tmp_path):
    with killed_before_commit(jobs.MART), pytest.raises(Interrupted):
        jobs.run_project(spark, awkward_dir, str(tmp_path))
    assert not Table(spark, f"{tmp_path}/{jobs.MART}").exists()

    jobs.run_project(spark, awkward_dir, str(tmp_path))
    for name, sql in [
        (jobs.MART, duckdb_sql.ONBOARDING_MART),
        ("key_tests", duckdb_sql.KEY_TESTS),
        ("dim_merchant", "FROM dim_merchant"),
    ]:
        assert_same_rows(
            Table(spark, f"{tmp_path}/{name}").read(), run_sql(awkward_dir, sql)
        )
    assert_same_rows(
        spark.table("tr__business_calendar_calcs"),
        run_sql(awkward_dir, duckdb_sql.BUSINESS_METRICS),
    )


def test_merchant_name_refresh_is_idempotent(spark, raw, tmp_path):
    table = Table(spark, str(tmp_path))
    sources = build_onboarding_sources(spark, raw)
    jobs.store_name_history(table, sources.log)
    first_result = jobs.refresh_merchant_names(table, sources.dim_merchant)
    assert to_sorted_rows(first_result)[0] == (1, 5, "Old name", "Name", True)
    assert_same_rows(
        jobs.refresh_merchant_names(table, sources.dim_merchant), first_result
    )
