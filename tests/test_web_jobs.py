"""Tests for the web jobs: late-arriving data, failure recovery, settings, and output table layouts."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyloom.plans.web import duckdb_sql, jobs, queries, sessions, star
from tallyloom.plans.web.channels import with_channel_group
from tallyloom.plans.web.page_views import page_views
from tallyloom.sources.local import create_local_df
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import Table
from tests.support import (
    Interrupted,
    assert_same_rows,
    killed_before_commit,
    recorded_shuffles,
    to_sorted_rows,
    run_sql,
    write_sources,
)

START = datetime(2020, 9, 1, 12)


class EventBuilder:
    """Builds synthetic events, each arriving one day after the previous one."""

    def __init__(self, folder):
        self.folder = folder
        self.events = []
        self.context = []

    def link(self, event_id: int, page_view_id: str) -> None:
        self.context.append(
            {
                "root_id": event_id,
                "page_view_id": page_view_id,
                "root_tstamp": self._now(),
            }
        )

    def send(
        self,
        page_view_id: str,
        minute: float,
        device_id: str,
        event_name: str = "page_view",
        **fields,
    ) -> int:
        event_id = len(self.events)
        timestamps = {
            "derived_tstamp": START + timedelta(minutes=minute),
            "collector_tstamp": self._now(),
        }
        self.events.append(
            {
                "event_id": event_id,
                "event_name": event_name,
                "domain_userid": device_id,
                **timestamps,
                **fields,
            }
        )
        self.link(event_id, page_view_id)
        return event_id

    def source_dir(self) -> str:
        tables = {"web_events": self.events, "web_page_context": self.context}
        return write_sources(self.folder / f"after-{len(self.context)}", tables)

    def _now(self) -> datetime:
        return START + timedelta(days=len(self.context) + 1)


@pytest.fixture
def tracker(tmp_path):
    return EventBuilder(tmp_path)


@pytest.fixture
def update(spark, tracker, tmp_path):
    """Run the incremental job, check sessions and page views against the reference SQL, and return the sessions."""

    def run() -> list[tuple]:
        source_dir = tracker.source_dir()
        jobs.update_sessions(*jobs.read_tracking(spark, source_dir), str(tmp_path))
        stored_sessions = Table(spark, f"{tmp_path}/sessions").read().toArrow()
        assert_same_rows(stored_sessions, run_sql(source_dir, duckdb_sql.SESSIONS))
        assert_same_rows(
            Table(spark, f"{tmp_path}/page_views").read(),
            run_sql(source_dir, duckdb_sql.PAGE_VIEWS),
        )
        return to_sorted_rows(
            stored_sessions, "domain_userid", "attributed_user_id", "page_views"
        )

    return run


def test_late_rows_merge_split_reassign_and_remove_sessions(
    spark, tracker, update, tmp_path
):
    tracker.send("elsewhere", -50_000, "other")
    tracker.send("first", 0, "d")
    tracker.send("last", 50, "d")
    assert update() == [("d", "d", 1), ("d", "d", 1), ("other", "other", 1)]
    initial_partitions = set(tmp_path.glob("sessions/data/*/*=*"))

    bridge_event_id = tracker.send("bridge", 25, "d", user_id="u")
    assert update()[0] == ("d", "u", 3)

    tracker.link(bridge_event_id, "conflicting")
    assert update()[:2] == [("d", "d", 1), ("d", "d", 1)]

    tracker.send("first", 1, "d", "page_ping", useragent="examplebot")
    tracker.send("last", 51, "d", "page_ping", useragent="examplebot")
    assert update() == [("other", "other", 1)]

    rewritten_df = spark.read.parquet(
        *map(str, set(tmp_path.glob("sessions/data/*/*=*")) - initial_partitions)
    )
    assert set(to_sorted_rows(rewritten_df, "domain_userid")) == {("d",)}


def test_late_event_does_not_shuffle_unchanged_rows_from_same_day(
    spark, tracker, update
):
    num_visits = 500
    for i in range(num_visits):
        tracker.send(f"view-{i}", 0, f"device-{i}")
        tracker.events[-1]["collector_tstamp"] = tracker.context[-1]["root_tstamp"] = (
            START
        )
    update()
    tracker.send("view-0", 1, "device-0", "page_ping")
    with recorded_shuffles(spark) as shuffle_row_counts:
        update()
    # One shuffle builds the event-to-page-view links, and another partitions them by week.
    assert len([count for count in shuffle_row_counts if count > num_visits / 10]) == 2


def test_backdated_rows_below_watermark_are_ingested(tracker, update):
    tracker.send("first", 0, "a")
    tracker.send("second", 0, "b")
    update()
    tracker.send("backdated", 0, "c")
    tracker.events[-1]["collector_tstamp"] = tracker.context[-1]["root_tstamp"] = START
    assert update()[-1] == ("c", "c", 1)


def test_recovers_from_failure_between_table_commits_after_new_data_arrives(
    spark, tracker, update, tmp_path
):
    tracker.send("view", 10, "a")
    update()
    tracker.send("view", 5, "b")
    with killed_before_commit("sessions"), pytest.raises(Interrupted):
        update()
    sessions_table = Table(spark, f"{tmp_path}/sessions")
    assert to_sorted_rows(sessions_table.read(), "domain_userid") == [("a",)]

    tracker.send("view", 0, "c")
    assert update() == [("c", "c", 1)]
    version = sessions_table.version()
    update()
    assert sessions_table.version() == version


def test_changed_settings_trigger_full_rebuild(spark, tracker, tmp_path):
    tracker.send("first", 0, "d", useragent="examplebot")
    tracker.send("second", 45, "d")
    tracker.send("third", 46, "d", useragent="Monitor")
    source_dir = tracker.source_dir()
    columns = ("session_start", "page_views", "user_engaged")

    outputs = jobs.run_model(spark, source_dir, str(tmp_path))
    assert to_sorted_rows(outputs["sessions"], *columns) == [
        (START + timedelta(minutes=45), 2, False)
    ]
    settings = jobs.WebSettings(
        timedelta(hours=1), F.col("page_views") > 1, ["Monitor"]
    )
    outputs = jobs.run_model(
        spark, source_dir, str(tmp_path), settings, incremental=True
    )
    assert to_sorted_rows(outputs["sessions"], *columns) == [(START, 2, True)]


def test_custom_mapping_replaces_default_channels(spark):
    visits = [
        (" CPC", None, "search"),
        ("flyer",),
        ("", "http://A.example", "search"),
        (None, None, "email"),
    ]
    df = create_local_df(
        spark,
        visits,
        "marketing_medium string, referer_url string, referer_medium string",
    )
    rules = [
        (1, "marketing_medium", "Flyer", "Print"),
        (2, "referer_host", "a.example", "Partner"),
    ]
    mapping_df = create_local_df(spark, rules, SCHEMAS["channel_mapping"])
    default, custom = (
        [row[-1] for row in to_sorted_rows(with_channel_group(df, mapping))]
        for mapping in (None, mapping_df)
    )
    assert default == ["Email", "Organic Search", "Paid Search", "Other"]
    assert custom == ["Referral", "Partner", "Other", "Print"]


def test_gap_in_session_page_view_index_fails_job(spark, tracker):
    for minute in range(3):
        tracker.send(f"view-{minute}", minute, "d")
    indexed_views = sessions.number_page_views(
        page_views(*jobs.read_tracking(spark, tracker.source_dir()))
    )
    with pytest.raises(SparkRuntimeException, match="highest in-session index"):
        sessions.aggregate_sessions(
            indexed_views.filter("page_view_in_session_index != 2")
        ).collect()


def test_clustered_table_deduplicates_events_and_buckets_by_device(spark, source_dir):
    stored_df = queries.events_clustered_table(spark, source_dir)
    expected = run_sql(
        source_dir,
        "SELECT DISTINCT event_id, domain_userid, derived_tstamp, event_name FROM web_events",
    )
    assert_same_rows(stored_df.drop("bucket"), expected)
    device_buckets = set(to_sorted_rows(stored_df.dropna(), "domain_userid", "bucket"))
    assert len(device_buckets) == len(dict(device_buckets))
    assert len(set(dict(device_buckets).values())) > 1 or not device_buckets


def test_star_schema_preserves_events_with_stable_surrogate_keys(spark, awkward_dir):
    star_df = queries.web_star_schema(spark, awkward_dir)
    attributes_df = star_df.drop("page_key", "channel_key")
    events_sql = f"""SELECT DISTINCT {", ".join(attributes_df.columns)} FROM web_events
                 WHERE event_name IN ('page_view', 'link_click', 'change_form', 'submit_form', 'social_interaction')"""
    assert_same_rows(attributes_df, run_sql(awkward_dir, events_sql))
    for key_column, columns in star.DIMENSIONS.values():
        surrogate_keys = defaultdict(set)
        for surrogate_key, *natural_key in to_sorted_rows(
            star_df, key_column, *columns
        ):
            surrogate_keys[tuple(natural_key)].add(surrogate_key)
        assert all(len(keys) == 1 for keys in surrogate_keys.values())
        assert len(set().union(*surrogate_keys.values()) - {None}) == len(
            surrogate_keys
        )
    assert_same_rows(queries.web_star_schema(spark, awkward_dir), star_df)
