"""Test that sliced windows match native window functions and distribute hot keys across partitions."""

import random
import re
from datetime import datetime, timedelta
from itertools import groupby
from time import monotonic

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import ordered
from tallyloom.operators.ordered import order_within_keys
from tallyloom.operators.runs import (
    find_consecutive_repeats,
    runs,
    collect_trailing_distinct,
)
from tallyloom.operators.sessions import (
    aggregate_activity_spans,
    merge_spans,
    number_sessions,
)
from tallyloom.sources.local import create_local_df
from tests.support import assert_same_rows, plan_of, to_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("eager_slicing")

SCHEMA = "key string, place bigint, value int"


def generate_ordered_rows(size: int) -> list[tuple]:
    """Generate ordered rows with two hot keys (one of them null) and long runs of null values."""
    rng = random.Random(size)
    keys = [None] * 10 + ["hot"] * 10 + list("abcdefghij")
    return [
        (
            rng.choice(keys),
            position**3,
            None if position % 100 < 30 else rng.choice([None, 1, 1, 1, 12]),
        )
        for position in range(-size // 2, size // 2)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("size", [20, 3_000])
def test_sliced_windows_match_native_windows(spark, keys, size):
    df = create_local_df(spark, generate_ordered_rows(size), SCHEMA)
    sliced = order_within_keys(df.union(df), keys, ["place"], distinct=True)
    assert sliced.sliced
    actual = sliced.extend(
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
        number=ordered.position(),
    ).extend(
        total=ordered.running_sum("before"),
        low=ordered.running_min("after"),
        high=ordered.running_max("value"),
    )

    window = Window.partitionBy(*keys).orderBy("place")
    base_exprs = {
        "before": F.lag("value"),
        "after": F.lead("value"),
        "number": F.count("*"),
    }
    running_exprs = {
        "total": F.sum("before"),
        "low": F.min("after"),
        "high": F.max("value"),
    }
    for exprs in (base_exprs, running_exprs):
        df = df.withColumns({name: expr.over(window) for name, expr in exprs.items()})
    assert_same_rows(actual.rows(), df)


@pytest.mark.parametrize(("size", "frame"), [(20, 1), (20, 5), (3_000, 3)])
def test_trailing_frames_span_multiple_short_slices(spark, size, frame):
    data = generate_ordered_rows(size)
    values = [value for _, _, value in data]
    expected = [
        (position, sorted(set(values[max(0, index - frame + 1) : index + 1]) - {None}))
        for index, (_, position, _) in enumerate(data)
    ]
    assert (
        to_sorted_rows(
            collect_trailing_distinct(
                create_local_df(spark, data, SCHEMA), "value", "place", frame
            )
        )
        == expected
    )


def test_runs_continue_across_slices(spark):
    data = generate_ordered_rows(600) + [
        ("hot", 10**12 + offset, 7) for offset in range(600)
    ]
    expected = set()
    for key in {row[0] for row in data}:
        for value, run in groupby(
            (row for row in data if row[0] == key), key=lambda row: row[2]
        ):
            positions = [row[1] for row in run]
            if value is not None and len(positions) >= 2:
                expected.add((key, value, positions[0], positions[-1], len(positions)))
    assert (
        set(
            to_sorted_rows(
                runs(create_local_df(spark, data, SCHEMA), "value", "place", ["key"], 2)
            )
        )
        == expected
    )


def test_consecutive_repeats_exclude_short_leading_run_and_nulls(spark):
    df = create_local_df(
        spark,
        enumerate([1, 1, 2, 12, 12, 12, 3, None, 3, 3, None, None, None]),
        "place int, value int",
    )
    assert to_sorted_rows(find_consecutive_repeats(df, "value", "place", 3)) == [(12,)]


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 10) AS key", "0 AS time"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = (
            order_within_keys(df, ["key"], ["time", "id"])
            .extend(number=ordered.position())
            .rows()
        )
        partition_stats = (
            numbered.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("number"))
            .collect()
        )
    assert max(row[2] for row in partition_stats) == 100_000
    assert max(row[1] for row in partition_stats) < 2 * 300_000 / 8


def test_unsplittable_duplicate_rows_are_treated_as_hot_key(spark):
    df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "IF(id % 3 = 0, 0, id) AS place"
    )
    numbered = (
        order_within_keys(df, ["key"], ["place"], distinct=True)
        .extend(number=ordered.position())
        .rows()
    )
    plan_after_hot_key_filter = plan_of(numbered).split("Join type: LeftSemi")[1]
    assert (
        re.findall(r"\(\d+\) (HashAggregate|Exchange)", plan_after_hot_key_filter)[0]
        == "HashAggregate"
    )
    assert numbered.count() == 6_001


def test_query_planning_is_fast_with_thousands_of_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        numbered = (
            order_within_keys(spark.range(200_000), [], ["id"])
            .extend(number=ordered.position())
            .rows()
        )
        start_time = monotonic()
        plan_of(numbered)
    assert monotonic() - start_time < 10


def test_uses_native_window_without_hot_keys(spark):
    assert not order_within_keys(
        spark.range(1_000).withColumn("key", F.col("id") % 100), ["key"], ["id"]
    ).sliced


def test_both_sessionization_methods_split_only_when_gap_exceeds_timeout(spark):
    timeout = timedelta(minutes=7)
    start = datetime(2020, 1, 1, 23, 55)
    times = [start, start + timeout, start + 2 * timeout + timedelta(microseconds=1)]
    df = create_local_df(
        spark, [("a", time) for time in times], "key string, time timestamp_ntz"
    )

    numbered = number_sessions(
        order_within_keys(df, ["key"], ["time"]), "time", timeout
    )
    assert to_sorted_rows(
        numbered, "row_index", "session_index", "in_session_index"
    ) == [(1, 1, 1), (2, 1, 2), (3, 2, 1)]
    merged = merge_spans(
        aggregate_activity_spans(df, ["key"], "time", timeout, n=F.count("*")),
        ["key"],
        timeout,
        ["n"],
    )
    assert to_sorted_rows(merged) == [
        ("a", times[0], times[1], 2),
        ("a", times[2], times[2], 1),
    ]
