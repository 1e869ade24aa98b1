"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tallyloom.operators.profile import compute_approx_profile
from tallyloom.plans.quality.queries import approx_column_profile
from tallyloom.plans.web import content, queries
from tallyloom.plans.web.duckdb_sql import (
    GAPS_BY_DEVICE_TYPE,
    IS_LANDING,
    REFERER_MEDIUM,
)
from tests.support import to_sorted_rows, run_sql


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def get_sorted_gaps(source_dir: str) -> dict[str | None, list[int]]:
    gaps = defaultdict(list)
    for device_type, gap in to_sorted_rows(run_sql(source_dir, GAPS_BY_DEVICE_TYPE)):
        gaps[device_type].append(gap)
    return gaps


def test_channel_reach(spark, source_dir):
    landings_sql = f"""SELECT derived_tstamp::DATE AS day, coalesce(marketing_medium, {REFERER_MEDIUM}), domain_userid
                   FROM web_events WHERE {IS_LANDING} AND domain_userid IS NOT NULL"""
    visitors = defaultdict(set)
    for day, channel, device in to_sorted_rows(run_sql(source_dir, landings_sql)):
        visitors[day, channel].add(device)

    def get_trailing_visitors(day, channel) -> set:
        return set().union(
            *[
                v
                for (d, c), v in visitors.items()
                if c == channel and 0 <= (day - d).days < 28
            ]
        )

    expected = [
        (*key, about(len(visitors[key])), about(len(get_trailing_visitors(*key))))
        for key in sorted(visitors)
    ]
    assert to_sorted_rows(queries.approx_channel_reach(spark, source_dir)) == expected


def test_gap_quantiles(spark, source_dir):
    gaps = get_sorted_gaps(source_dir)
    actual = to_sorted_rows(queries.approx_gap_quantiles(spark, source_dir))
    assert [row[:2] for row in actual] == [
        (device_type, percentile)
        for device_type in gaps
        for percentile in (50, 75, 90, 95, 99)
    ]
    for device_type, percentile, count, gap in actual:
        assert count == len(gaps[device_type]) and gap in gaps[device_type]
        assert 100 * bisect_right(gaps[device_type], gap) / count >= percentile - 0.5
        assert 100 * bisect_left(gaps[device_type], gap) / count <= percentile + 0.5


def test_learned_timeout_minimises_within_cluster_variance(spark, source_dir):
    gaps = {
        device_type: np.array(values)
        for device_type, values in get_sorted_gaps(source_dir).items()
        if len(set(values)) > 1
    }

    def compute_cost(values: np.ndarray, timeout: int) -> float:
        return sum(
            len(cluster) * np.log1p(cluster).var()
            for cluster in (values[values <= timeout], values[values > timeout])
        )

    actual = to_sorted_rows(queries.learned_session_timeout(spark, source_dir))
    assert [row[0] for row in actual] == list(gaps)
    for device_type, count, timeout, short_gap_count in actual:
        values = gaps[device_type]
        assert (count, short_gap_count) == (len(values), (values <= timeout).sum())
        assert compute_cost(values, timeout) == pytest.approx(
            min(compute_cost(values, candidate) for candidate in np.unique(values)[:-1])
        )


def test_event_column_profile(spark, source_dir):
    events = run_sql(source_dir, "FROM web_events")
    expected = [
        (
            name,
            len(events),
            events[name].null_count,
            about(len(events[name].drop_null().unique())),
        )
        for name in sorted(events.column_names)
    ]
    assert to_sorted_rows(approx_column_profile(spark, source_dir)) == expected


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(500_000).selectExpr(
        "id", "string(id % 40000) AS text", "'' AS blank", "int(NULL) AS nothing"
    )
    expected = [
        ("blank", 1),
        ("id", about(500_000)),
        ("nothing", 0),
        ("text", about(40_000)),
    ]
    assert (
        to_sorted_rows(compute_approx_profile(df), "column_name", "approx_distinct")
        == expected
    )


def test_popular_pages(spark, source_dir):
    counts_sql = """SELECT page_urlhost, page_urlpath, count(DISTINCT event_id) FROM web_events
                WHERE event_name = 'page_view' AND page_urlhost IS NOT NULL AND page_urlpath IS NOT NULL GROUP BY ALL"""
    pages = to_sorted_rows(run_sql(source_dir, counts_sql))
    total_views = sum(views for *_, views in pages)
    expected = [(*page, total_views) for page in pages if page[2] * 200 >= total_views]
    assert to_sorted_rows(queries.approx_popular_pages(spark, source_dir)) == expected


def test_detects_page_at_threshold_when_cardinality_exceeds_sketch_size(spark):
    path_expr = "CASE WHEN id % 200 = 0 THEN '/popular' WHEN id % 400 = 1 THEN '/not-quite' ELSE string(id) END"
    events = spark.range(400_000).selectExpr(
        "id AS event_id",
        "'page_view' AS event_name",
        "'a.example' AS page_urlhost",
        f"{path_expr} AS page_urlpath",
    )
    assert to_sorted_rows(content.popular_pages(events)) == [
        ("a.example", "/popular", pytest.approx(2_000, abs=200), 400_000)
    ]
