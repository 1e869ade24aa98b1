"""Check that streaming results match batch results despite out-of-order rows, duplicates, and crashes."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans.identity.duckdb_sql import IDENTITY_MAP
from tallyloom.plans.onboarding.duckdb_sql import ONBOARDING_MART
from tallyloom.plans.patterns.duckdb_sql import FIRST_INTEREST
from tallyloom.sources.files import Folder
from tallyloom.sources.raw import read_source, stream_source
from tallyloom.sources.tables import Table
from tallyloom.streaming import duckdb_sql, queries, web
from tallyloom.streaming.closed_sessions import append_closed_sessions
from tallyloom.streaming.interest import maintain_first_interest
from tallyloom.streaming.onboarding import MILESTONE_CHANGES, maintain_mart
from tallyloom.streaming.page_view_time import maintain_page_view_time
from tallyloom.streaming.replay import await_queries
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Interrupted,
    assert_same_rows,
    killed_before_commit,
    build_raw_table,
    recorded_reads,
    recorded_shuffles,
    to_sorted_rows,
    run_sql,
    write_sources,
)

# Overlapping row ranges, as fractions of a table. The rows are not sorted by time.
BATCH_RANGES = [(0.6, 1.0), (0.0, 0.4), (0.3, 0.7)]


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream tables to a job in batches and inject one failure, by default just before the result table is committed."""

    def run(job, result_table: str, *source_tables: str, crash=None) -> Table:
        def process_available_data() -> None:
            streams = [
                stream_source(spark, str(tmp_path), name) for name in source_tables
            ]
            job(*streams, target=f"{tmp_path}/target").awaitTermination()

        for batch_id, (start, end) in enumerate(BATCH_RANGES):
            for name in source_tables:
                rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
                landing_dir = tmp_path / f"{name}.parquet"
                landing_dir.mkdir(exist_ok=True)
                pq.write_table(
                    rows[int(start * len(rows)) : int(end * len(rows))],
                    landing_dir / f"{batch_id}.parquet",
                )
            if batch_id == 1:
                with crash or killed_before_commit(result_table), pytest.raises(
                    StreamingQueryException, match="Interrupted"
                ):
                    process_available_data()
            else:
                process_available_data()
        return Table(spark, f"{tmp_path}/target/{result_table}")

    return run


def simulate_partial_append_failure():
    """Make an append to a history table fail after only its earlier date partitions have been moved into place."""
    original_rename = Folder.rename

    def fail_on_november_partition(folder: Folder, src: str, dst: str) -> None:
        if dst.startswith("date=2020-11"):
            raise Interrupted
        original_rename(folder, src, dst)

    return patch.object(Folder, "rename", fail_on_november_partition)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on synthetic events from one device, each given as an (event time, arrival time) pair."""
    landing_dir = tmp_path / "web_events.parquet"
    landing_dir.mkdir()

    def run(job, *timestamps: tuple[datetime, datetime]) -> None:
        defaults = {"event_name": "page_view", "domain_userid": "d"}
        rows = [
            {
                **defaults,
                "event_id": hash(ts),
                "derived_tstamp": ts[0],
                "collector_tstamp": ts[1],
            }
            for ts in timestamps
        ]
        pq.write_table(
            build_raw_table("web_events", rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        await_queries(
            job(stream_source(spark, str(tmp_path), "web_events"), f"{tmp_path}/target")
        )

    return run


@pytest.mark.parametrize(
    ("job", "result", "sql"),
    [
        pytest.param(
            web.maintain_identity_map, "identity_map", IDENTITY_MAP, id="identity_map"
        ),
        pytest.param(
            web.maintain_sessions,
            "sessions",
            duckdb_sql.VISITOR_SESSIONS,
            id="sessions",
        ),
        pytest.param(
            web.maintain_channel_traffic,
            "channel_traffic",
            duckdb_sql.CHANNEL_TRAFFIC,
            id="traffic",
        ),
    ],
)
def test_event_streams_match_reference_sql(feed, awkward_dir, job, result, sql):
    assert_same_rows(feed(job, result, "web_events").read(), run_sql(awkward_dir, sql))


def test_sessions_count_events_once_after_partial_dedup_state_write(feed, awkward_dir):
    sessions = feed(
        web.maintain_sessions,
        "sessions",
        "web_events",
        crash=simulate_partial_append_failure(),
    )
    assert_same_rows(sessions.read(), run_sql(awkward_dir, duckdb_sql.VISITOR_SESSIONS))


@pytest.mark.parametrize(
    "crash",
    [None, simulate_partial_append_failure()],
    ids=["before_publishing", "while_appending"],
)
def test_page_view_time_matches_reference_sql(feed, awkward_dir, crash):
    view_times = feed(
        maintain_page_view_time,
        "page_view_time",
        "web_events",
        "web_page_context",
        crash=crash,
    ).read()
    assert_same_rows(
        view_times, run_sql(awkward_dir, duckdb_sql.MATCHED_PAGE_VIEW_TIME)
    )


def test_late_and_duplicate_matches_count_once_without_shuffling_full_partitions(
    spark, tmp_path
):
    late_evening = datetime(2020, 1, 1, 23, 30)
    target = f"{tmp_path}/target"

    def process_batch(
        batch_id: int,
        events: list[tuple[int, int]],
        contexts: list[tuple[int, str, int]],
    ) -> None:
        ping = {
            "event_name": "page_ping",
            "collector_tstamp": late_evening + timedelta(hours=1),
        }
        tables = {
            "web_events": [
                {
                    **ping,
                    "event_id": event_id,
                    "derived_tstamp": late_evening + timedelta(seconds=second),
                }
                for event_id, second in events
            ],
            "web_page_context": [
                {
                    "root_id": event_id,
                    "page_view_id": page_view_id,
                    "root_tstamp": late_evening + timedelta(hours=hour),
                }
                for event_id, page_view_id, hour in contexts
            ],
        }
        for name, rows in tables.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                build_raw_table(name, rows),
                tmp_path / f"{name}.parquet/{batch_id}.parquet",
            )
        await_queries(
            maintain_page_view_time(
                *[stream_source(spark, str(tmp_path), name) for name in tables], target
            )
        )

    process_batch(
        0, [(i, 0) for i in range(500)], [(i, f"view-{i}", 0) for i in range(500)]
    )
    with recorded_shuffles(spark) as shuffle_row_counts:
        process_batch(
            1, [(0, 0), (500, 5), (501, 15)], [(500, "view-0", 1), (501, "view-0", 1)]
        )
    assert 0 < max(shuffle_row_counts) < 50
    # A duplicate match arrives two hours after the original, on a different date.
    process_batch(2, [], [(0, "view-0", 2)])

    actual = to_sorted_rows(
        Table(spark, f"{target}/page_view_time").read(),
        "page_view_id",
        "event_count",
        "time_engaged_in_s",
    )
    assert actual == sorted(
        [("view-0", 3, 20), *[(f"view-{i}", 1, 10) for i in range(1, 500)]]
    )


def test_onboarding_mart_matches_reference_sql_with_bounded_state(feed, awkward_dir):
    mart = feed(
        partial(maintain_mart, dimension_dir=awkward_dir),
        "mart",
        "onboarding_applications",
    )
    assert_same_rows(mart.read(), run_sql(awkward_dir, ONBOARDING_MART))
    assert (
        mart.read(bookkeeping=True).filter(f"size({MILESTONE_CHANGES}) > 10").isEmpty()
    )


def test_dimension_changes_propagate_to_unchanged_applications(spark, tmp_path):
    tables = generate_edge_case_tables()
    landing_dir = tmp_path / "onboarding_applications.parquet"
    landing_dir.mkdir()

    def run_and_verify(changes: list[dict], step: int) -> None:
        if changes:
            pq.write_table(
                build_raw_table("onboarding_applications", changes),
                landing_dir / f"{step}.parquet",
            )
        source_dir = write_sources(tmp_path / f"step-{step}", tables)
        await_queries(
            maintain_mart(
                stream_source(spark, str(tmp_path), "onboarding_applications"),
                source_dir,
                str(tmp_path),
            )
        )
        assert_same_rows(
            Table(spark, f"{tmp_path}/mart").read(),
            run_sql(source_dir, ONBOARDING_MART),
        )

    def rename_merchant(merchant_id: int, loaded_at: datetime) -> None:
        for row in tables["dim_merchant"]:
            if row["merchant_account_id"] == merchant_id:
                row.update(merchant_name="New name", loaded_at=loaded_at)

    run_and_verify(tables["onboarding_applications"], 0)
    rename_merchant(3, datetime(2021, 1, 1))
    tables["dim_opportunity"].append(
        {"opportunity_id": 2, "sales_rep": "Late", "loaded_at": datetime(2020, 1, 1)}
    )
    tables["onboarding_applications"].append(
        {**tables["onboarding_applications"][0], "application_id": 999}
    )
    run_and_verify(tables["onboarding_applications"][-1:], 1)
    rename_merchant(4, datetime(2021, 1, 2))
    del tables["dim_user"][1:]
    run_and_verify([], 2)


def test_first_interest_matches_reference_sql(spark, feed, awkward_dir):
    job = partial(
        maintain_first_interest,
        tags=read_source(spark, awkward_dir, "conversation_tags"),
    )
    first_interest = feed(
        job, "first_interest", "crm_contacts", "support_conversations"
    )
    assert_same_rows(first_interest.read(), run_sql(awkward_dir, FIRST_INTEREST))


def test_load_validated_writes_each_event_unchanged_exactly_once(
    spark, feed, awkward_dir, tmp_path
):
    feed(
        web.load_validated,
        "accepted",
        "web_events",
        crash=simulate_partial_append_failure(),
    )
    accepted, rejected = (
        spark.read.parquet(f"{tmp_path}/target/{name}")
        for name in ("accepted", "rejected")
    )
    stored_df = accepted.unionByName(rejected.drop("reason")).drop("date", "batch")
    assert_same_rows(
        stored_df, run_sql(awkward_dir, "SELECT DISTINCT * FROM web_events")
    )
    assert accepted.filter(web.rejection_reason().isNotNull()).isEmpty()
    assert rejected.filter("reason IS NULL").isEmpty()


@pytest.mark.parametrize(
    "job", [web.maintain_sessions, web.maintain_channel_traffic, web.load_validated]
)
def test_late_and_future_events_read_only_affected_partitions(deliver, job):
    days = [datetime(2020, month, 15, 12) for month in range(1, 7)]
    deliver(job, *zip(days, days))
    with recorded_reads() as paths:
        deliver(
            job,
            (days[0] + timedelta(minutes=1), days[-1]),
            (datetime(2099, 1, 1), days[-1]),
        )
    months_read = {
        Path(path).name.partition("=")[2][:7]
        for path in paths
        if "=" in Path(path).name
    }
    assert months_read and months_read <= {"2020-01", "2020-06", "2099-01"}


def test_late_event_merges_into_multi_day_session(spark, deliver, tmp_path):
    timestamps = [
        datetime(2020, 1, 1) + timedelta(minutes=25 * step) for step in range(400)
    ]
    deliver(
        web.maintain_sessions, *[(ts, ts) for ts in timestamps if ts != timestamps[390]]
    )
    deliver(web.maintain_sessions, (timestamps[390], timestamps[-1]))
    assert to_sorted_rows(Table(spark, f"{tmp_path}/target/sessions").read()) == [
        ("d", timestamps[0], timestamps[-1], 400, 400)
    ]


def test_sessions_are_appended_when_the_watermark_closes_them(spark, deliver, tmp_path):
    def event_at(minute: int, delay: int = 0) -> tuple[datetime, datetime]:
        return tuple(
            datetime(2020, 1, 1) + timedelta(minutes=offset)
            for offset in (minute, minute + delay)
        )

    deliver(append_closed_sessions, event_at(0), event_at(30), event_at(30))
    deliver(
        append_closed_sessions,
        event_at(30),
        event_at(60, 59),
        event_at(61, 60),
        event_at(190, -60),
        event_at(209),
    )
    assert (
        spark.read.schema("event_count long")
        .parquet(f"{tmp_path}/target/closed_sessions")
        .isEmpty()
    )
    deliver(append_closed_sessions, event_at(210))
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/target/closed_sessions")) == [
        ("d", event_at(0)[0], event_at(60)[0], 3, 3)
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/target/set_aside"), "reason"
    ) == [("clock_ahead",), ("late",)]


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    events = read_source(spark, awkward_dir, "web_events").repartition(5)
    events.write.saveAsTable(
        "default.web_events", path=f"{tmp_path}/web_events.parquet"
    )
    for source in (str(tmp_path), "catalog:default"):
        with patch("tallyloom.streaming.replay._cut", side_effect=AssertionError):
            assert_same_rows(
                queries.stream_identity_map(spark, source),
                run_sql(awkward_dir, IDENTITY_MAP),
            )
