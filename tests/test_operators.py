"""Test joins, calendars, column naming and other general-purpose operators."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.clock import DAY, HOUR
from tallyloom.operators.calendar import join_calendar, build_time_spine
from tallyloom.operators.components import connected_components
from tallyloom.operators.distributions import compute_percentiles
from tallyloom.operators.joins import anti_join, semi_join, join_lookup
from tallyloom.operators.memo import with_memoized
from tallyloom.operators.naming import standardize_name, standardize_column_names
from tallyloom.operators.shares import compute_conditional_share
from tallyloom.sources.local import create_local_df
from tests.support import assert_same_rows, plan_of, to_sorted_rows, settings


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, skew_conf):
        joined = join_lookup(df, df.groupBy("key").count(), "key")
        assert joined.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined)


def test_lookup_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(8_000).selectExpr("id", "IF(id < 10, id, NULL) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined = join_lookup(
            df, spark.range(5).selectExpr("id AS key", "-id AS value"), "key"
        )
        partition_sizes = (
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(size for _, size in to_sorted_rows(partition_sizes)) < 1_200


def test_semi_and_anti_joins_are_null_safe_but_lookup_join_is_not(spark):
    df = create_local_df(spark, [(None,), (0,), (1,)], "key int")
    lookup_df = create_local_df(
        spark, [(None, "none"), (1, "one")], "key int, name string"
    )
    assert to_sorted_rows(join_lookup(df, lookup_df, "key")) == [
        (None, None),
        (0, None),
        (1, "one"),
    ]
    assert to_sorted_rows(semi_join(df, lookup_df.select("key"))) == [(None,), (1,)]
    assert to_sorted_rows(anti_join(df, lookup_df.select("key"))) == [(0,)]


def test_time_spine_is_contiguous_and_end_exclusive(spark):
    start = datetime(2019, 1, 1)
    bounds = [
        (start, start + 25_000 * HOUR),
        (start, None),
        (start, start),
        (start, start - DAY),
    ]
    spine = build_time_spine(
        create_local_df(spark, bounds, "a timestamp_ntz, b timestamp_ntz"),
        HOUR,
        "a",
        "b",
        "hour",
    )
    assert to_sorted_rows(spine) == [
        (start + offset * HOUR,) for offset in range(25_000)
    ]


def test_calendar_join_keeps_one_row_per_unmatched_interval(spark):
    days = [datetime(2020, 12, day) for day in range(23, 30)]
    calendar = create_local_df(
        spark, [(days[0],), (days[1],), (days[5],)], "day timestamp_ntz"
    )
    bounds = [
        (1, days[1], days[5]),
        (2, days[2], days[4]),
        (3, days[0], None),
        (4, days[5], days[0]),
    ]
    intervals = create_local_df(
        spark, bounds, "id int, a timestamp_ntz, b timestamp_ntz"
    )
    joined = join_calendar(intervals, "a", "b", calendar, "day")
    assert to_sorted_rows(joined, "id", "day") == [
        (1, days[1]),
        (1, days[5]),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    hub_edges = [(5_000, node) for node in range(1_000, 3_000)]
    edges = create_local_df(
        spark, [*chain_edges, *hub_edges, (-1, -1), (-2, None)], "a int, b int"
    )
    actual = dict(to_sorted_rows(connected_components(edges)))
    assert actual.keys() == {*range(301), *range(1_000, 3_000), 5_000}
    assert all(
        component == actual[0 if node <= 300 else 5_000]
        for node, component in actual.items()
    )
    assert actual[0] <= 300 < actual[5_000]


def test_percentiles_are_not_interpolated(spark):
    df = create_local_df(
        spark,
        [("a", n) for n in (None, *range(1, 11))] + [(None, None)],
        "key string, n int",
    )
    actual = compute_percentiles(df, ["key"], "n", {"p50": 50, "p90": 90, "p91": 91})
    assert to_sorted_rows(actual) == [
        (None, 1, 0, None, None, None),
        ("a", 11, 10, 5, 9, 10),
    ]


def test_memoization_matches_direct_evaluation_on_cache_misses(spark):
    texts = (
        ["bot"] * 5 + ["person"] * 4 + ["rare bot", "rare", None, "x" * 5_000 + "bot"]
    )
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    is_bot = F.col("text").rlike("bot$")
    assert_same_rows(
        with_memoized(df, "hit", is_bot, of="text", remembered=4),
        df.withColumn("hit", is_bot),
    )


def test_conditional_share_keeps_zero_shares_by_default(spark):
    visits = [
        ("a", 1, True),
        ("a", 1, False),
        ("a", 2, None),
        ("a", None, True),
        ("b", 1, False),
    ]
    df = create_local_df(spark, visits, "key string, item int, mobile boolean")
    assert to_sorted_rows(
        compute_conditional_share(df, "key", "item", F.col("mobile"))
    ) == [("a", 2, 1, 0.5), ("b", 1, 0, 0.0)]
    assert to_sorted_rows(
        compute_conditional_share(df, "key", "item", F.col("mobile"), keep_zero=False)
    ) == [("a", 2, 1, 0.5)]


@pytest.mark.parametrize(
    ("name", "standard"),
    [
        ("tr_orderid", "txn_order_id"),
        ("tr_paid", "txn_paid"),
        ("ti_tr_x", "item_tr_x"),
        ("id", "id"),
        ("a_id", "a_id"),
    ],
)
def test_standardize_name_is_idempotent(name, standard):
    assert standardize_name(name) == standard == standardize_name(standard)


def test_standardize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="user_id"):
        standardize_column_names(create_local_df(spark, [], "userid int, user_id int"))
