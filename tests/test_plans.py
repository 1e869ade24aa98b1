"""Checks on the physical plan properties that determine whether a job scales."""

import re
from datetime import date, timedelta
from functools import partial
from unittest.mock import patch

import pytest

from tallyloom.operators.increments import (
    detect_source_changes,
    to_watermark_properties,
    is_on_days,
)
from tallyloom.plans.attribution import queries as attribution
from tallyloom.plans.identity import queries as identity
from tallyloom.plans.onboarding import queries as onboarding
from tallyloom.plans.onboarding.jobs import find_stale_applications
from tallyloom.plans.onboarding.sources import OnboardingSources
from tallyloom.plans.patterns import queries as patterns
from tallyloom.plans.web import page_views
from tallyloom.plans.web import queries as web
from tallyloom.plans.web.jobs import read_tracking
from tallyloom.sources.layout import replace_clustered
from tallyloom.sources.raw import read_source
from tallyloom.sources.tables import Table
from tests.support import plan_of, settings


def count_plan_nodes(node: str, df) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan_of(df), re.MULTILINE))


def written_by(query, *arguments):
    """Return the DataFrame that ``query`` would write with ``Table.replace``."""
    with patch.object(Table, "replace") as mock_replace:
        query(*arguments)
    return mock_replace.call_args.args[0]


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "query",
    [
        onboarding.onboarding_report,
        onboarding.applications_with_month_total,
        web.engagement_rule_comparison,
        web.channel_assignment,
        identity.stitch_users_by_ip,
        attribution.attribution_model_comparison,
        patterns.consecutive_numbers,
        patterns.rolling_distinct_types,
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(
    spark, sample_dir, query
):
    assert not re.findall(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition",
        plan_of(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (onboarding.business_time_in_status, 1),
        (onboarding.review_wait_slots, 1),
        (web.sessionize_events, 1),
        (web.page_view_events, 2),
        (web.events_standard_names, 0),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample_dir, query, shuffles):
    assert count_plan_nodes("Exchange", query(spark, sample_dir)) == shuffles


def test_skewed_sessionization_node_counts_before_exchange_reuse(
    spark, sample_dir, eager_slicing
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        sessions = web.sessionize_events(spark, sample_dir)
        assert (
            count_plan_nodes("Exchange", sessions),
            count_plan_nodes("Window", sessions),
        ) == (12, 8)


def test_page_views_avoid_top_k_and_sort_only_for_joins(spark, sample_dir):
    views = page_views.unstitched_page_views(*read_tracking(spark, sample_dir))
    assert [
        count_plan_nodes(node, views)
        for node in ("TakeOrderedAndProject", "SortAggregate", "Exchange")
    ] == [0, 4, 8]


def test_clustered_table_is_shuffled_once(spark, sample_dir):
    assert (
        count_plan_nodes(
            "Exchange", written_by(web.events_clustered_table, spark, sample_dir)
        )
        == 1
    )


@pytest.mark.parametrize(("count", "width"), [(20_000, 100), (4_000, 1_000)])
def test_clustered_write_bounds_task_size_as_row_count_or_width_grows(
    spark, tmp_path, count, width
):
    df = spark.range(count).selectExpr(
        "id % 50 AS key", "hash(id) AS time", f"repeat('x', {width}) AS text"
    )
    range_bytes = 100_000
    with settings(spark, {"spark.tallyloom.clusteredRangeBytes": str(range_bytes)}):
        clustered_df = written_by(
            partial(replace_clustered, distinct=True), df, str(tmp_path), "key", "time"
        )
    rows_per_task = (
        clustered_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in rows_per_task) == count
    assert max(row_count for _, row_count in rows_per_task) * width < 2 * range_bytes


@pytest.mark.parametrize(
    ("plan", "partitions"),
    [
        pytest.param(
            partial(written_by, web.content_performance), "16", id="hot_device"
        ),
        pytest.param(onboarding.applications_with_month_total, "64", id="few_months"),
    ],
)
def test_aqe_splits_skewed_join_without_forced_optimization(
    spark, sample_dir, plan, partitions
):
    skew_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with settings(spark, skew_conf):
        df = plan(spark, sample_dir)
        df.collect()
        assert re.search(r"Join\(skew=true\) LeftOuter", plan_of(df))


def test_find_stale_applications_filters_null_join_keys_at_scan(spark, sample_dir):
    sources = OnboardingSources.read(spark, sample_dir)
    cursors = {name: df.select("loaded_at") for name, df in sources.tables().items()}
    changes = detect_source_changes(
        cursors, to_watermark_properties(detect_source_changes(cursors, {}))
    )
    join_keys = {"opportunity_id", "merchant_account_id", "final_reviewer_id"}
    stored_df = sources.log.withColumnsRenamed({key: f"_{key}" for key in join_keys})
    plans = "".join(
        map(
            plan_of,
            find_stale_applications(
                stored_df, sources, changes, lookback=timedelta(days=1)
            ),
        )
    )
    assert join_keys <= set(re.findall(r"PushedFilters: \[IsNotNull\((\w+)\)\]", plans))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = plan_of(web.referrer_fields(spark, sample_dir))
    assert "EqualTo(event_name,page_view)" in plan
    assert (
        "ReadSchema: struct<event_id:bigint,event_name:string,referer_url:string,refr_medium:string>"
        in plan
    )


def test_high_water_mark_filter_is_pushed_down(spark, sample_dir):
    plan = plan_of(onboarding.high_water_mark_changes(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(modified_at.*GreaterThanOrEqual\(created_at",
        plan,
    )


def test_incremental_and_date_filters_are_pushed_down(spark, sample_dir):
    events = read_source(spark, sample_dir, "web_events")
    timestamps = events.select("collector_tstamp")
    previous = detect_source_changes(
        {"events": timestamps.where("collector_tstamp < TIMESTAMP_NTZ '2020-11-01'")},
        {},
    )
    new_events = detect_source_changes(
        {"events": timestamps}, to_watermark_properties(previous)
    )["events"].rows(events)
    assert "GreaterThan(collector_tstamp,2020-10-31" in plan_of(new_events)

    filtered_df = events.where(
        is_on_days(
            "collector_tstamp",
            [date(2020, 9, 2), date(2020, 11, 20), date(2020, 11, 21)],
        )
    )
    bounds = re.findall(
        r"ThanOrEqual\(collector_tstamp,2020-(.....)", plan_of(filtered_df)
    )
    assert bounds == ["09-02", "09-02", "11-20", "11-21"]
