"""Entry points that run the query patterns against a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.runs import (
    find_consecutive_repeats,
    runs,
    collect_trailing_distinct,
)
from tallyloom.operators.shares import compute_conditional_share
from tallyloom.plans.patterns.interest import (
    INTEREST_TAG,
    earliest_interest,
    get_interest_events,
)
from tallyloom.sources.raw import read_source


def first_interest(
    spark: SparkSession, source_dir: str, tag: str = INTEREST_TAG
) -> DataFrame:
    """Return the earliest interest timestamp per email across form submissions and support conversations."""
    tables = ("crm_contacts", "support_conversations", "conversation_tags")
    return earliest_interest(
        get_interest_events(
            *[read_source(spark, source_dir, name) for name in tables], tag
        )
    )


def sensor_event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct event types per sensor, ordered by sensor ID."""
    return (
        read_source(spark, source_dir, "sensor_events")
        .groupBy("sensor_id")
        .agg(F.count_distinct("event_type").alias("num_of_event_types"))
        .orderBy("sensor_id")
    )


def mobile_session_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's share of sessions on mobile devices."""
    events = read_source(spark, source_dir, "web_events")
    shares = compute_conditional_share(
        events, "user_id", "domain_sessionid", F.col("dvce_type") == "mobile"
    )
    return shares.withColumnsRenamed(
        {
            "total": "total_sessions",
            "matching": "mobile_sessions",
            "share": "pc_of_sessions_on_mobile",
        }
    )


def consecutive_numbers(
    spark: SparkSession, source_dir: str, times: int = 3
) -> DataFrame:
    """Find event types that occur in at least ``times`` consecutive readings across all sensors."""
    readings = read_source(spark, source_dir, "sensor_events")
    return find_consecutive_repeats(readings, "event_type", "reading_id", times).toDF(
        "num"
    )


def sensor_type_runs(
    spark: SparkSession, source_dir: str, min_length: int = 3
) -> DataFrame:
    """Find each sensor's runs of at least ``min_length`` consecutive readings with the same event type."""
    readings = read_source(spark, source_dir, "sensor_events")
    return runs(readings, "event_type", "reading_id", ["sensor_id"], min_length).select(
        "sensor_id",
        F.col("run_start").alias("first_reading_id"),
        F.col("run_end").alias("last_reading_id"),
        "event_type",
        "run_length",
    )


def rolling_distinct_types(
    spark: SparkSession, source_dir: str, size: int = 3
) -> DataFrame:
    """For each reading, list the distinct event types in a trailing window of ``size`` readings across all sensors."""
    readings = read_source(spark, source_dir, "sensor_events")
    return collect_trailing_distinct(readings, "event_type", "reading_id", size).select(
        "reading_id",
        F.array_join(F.col("distinct_values").cast("array<string>"), ",").alias(
            "distinct_types"
        ),
        F.size("distinct_values").alias("distinct_count"),
    )
