"""Test publishing the onboarding project to a catalog."""

import logging
from datetime import datetime

import pytest

from tallyloom.cli import main
from tallyloom.functions.business_time import WorkingHours
from tallyloom.plans.onboarding import models
from tallyloom.plans.onboarding.catalog import publish_project
from tallyloom.plans.onboarding.changes import stage_changes
from tallyloom.plans.onboarding.sources import (
    DIMENSION_KEYS,
    CHANGE_LOG_TABLE,
    OnboardingSources,
)
from tests.support import assert_same_rows


def test_published_models_are_queryable_from_another_session(
    spark, awkward_dir, tmp_path, caplog
):
    sources = OnboardingSources.read(spark, awkward_dir)
    hours = WorkingHours(8, 20)
    spark.sql("CREATE SCHEMA landing")
    spark.sql(f"CREATE SCHEMA marts LOCATION '{tmp_path}/our marts'")
    for name, df in sources.loaded_before(datetime(2020, 6, 1)).tables().items():
        df.write.saveAsTable(f"landing.{name}")
    with caplog.at_level(logging.WARNING):
        assert (
            len(publish_project(spark, "spark_catalog.landing", "marts", hours)) == 13
        )
    assert "landing.dim_user was last loaded at 2020" in caplog.text

    for name, df in sources.tables().items():
        df.write.insertInto(f"landing.{name}", overwrite=True)
    assert (
        main(
            "publish --source landing --target marts --open-hour 8 --close-hour 20".split(),
            spark,
        )
        == 0
    )

    expected = {
        **{
            f"{prefix}{name}": sources.tables()[name]
            for name in DIMENSION_KEYS
            for prefix in ("", "stg__")
        },
        f"stg__{CHANGE_LOG_TABLE}": stage_changes(sources.log),
        "stg__business_calendar": models.business_calendar(sources.log, hours),
        f"tr__{CHANGE_LOG_TABLE}": models.application_events(sources, hours),
        "tr__business_calendar_calcs": models.business_metrics(sources, hours),
        CHANGE_LOG_TABLE: models.mart(sources, hours),
    }
    reader_session = spark.newSession()
    for name, df in expected.items():
        assert_same_rows(reader_session.sql(f"SELECT * FROM marts.{name}"), df)
    with pytest.raises(ValueError, match="schema of their own"):
        publish_project(spark, "landing", "spark_catalog.landing")
