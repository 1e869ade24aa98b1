"""Monitors for source freshness, late-arriving data and event tracking quality."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import (
    HOUR,
    truncate_to_date,
    to_naive_utc,
    to_interval,
    seconds_between,
    timestamp_literal,
)
from tallyloom.operators.checks import find_aggregate_mismatches
from tallyloom.operators.joins import join_one_to_one, union_all
from tallyloom.plans.web.events import PAGE_VIEW, deduplicate_events, has_event_name
from tallyloom.plans.web.page_views import page_view_links

WARN_AFTER = timedelta(hours=6)


def freshness(
    sources: Mapping[str, DataFrame],
    as_of: datetime | None = None,
    warn_after: timedelta = WARN_AFTER,
    loaded_at_col: str = "loaded_at",
) -> DataFrame:
    """Compute each source's age at ``as_of`` (default: now). Stale or empty sources get the status ``warn``."""
    latest_loads = union_all(
        df.agg(
            F.lit(name).alias("source_name"),
            F.max(loaded_at_col).alias("max_loaded_at"),
        )
        for name, df in sources.items()
    )
    status = F.when(F.col("age_s") <= warn_after.total_seconds(), "pass").otherwise(
        "warn"
    )
    age_seconds = seconds_between(
        "max_loaded_at", timestamp_literal(to_naive_utc(as_of))
    )
    return latest_loads.withColumn("age_s", age_seconds).withColumn("status", status)


def count_late_arrivals(
    sources: Mapping[str, DataFrame], allowed_hours: Sequence[int] = (1, 6, 24, 72, 720)
) -> DataFrame:
    """Count rows whose arrival delay exceeds each threshold in ``allowed_hours``.

    Each source must have exactly two columns: event time, then arrival time. Late rows are
    those that a lookback window or watermark of that length could miss.
    """
    delay = F.col("arrived_at") - F.col("happened_at")
    late_counts = [
        F.struct(
            F.lit(hours).alias("allowed_hours"),
            F.count_if(delay > to_interval(hours * HOUR)).alias("late_rows"),
        )
        for hours in allowed_hours
    ]
    return union_all(
        df.toDF("happened_at", "arrived_at")
        .agg(F.count("*").alias("row_count"), F.array(*late_counts).alias("limits"))
        .select(F.lit(name).alias("source_name"), "row_count", F.inline("limits"))
        for name, df in sources.items()
    ).withColumn("late_share", F.try_divide("late_rows", "row_count"))


def context_coverage(events: DataFrame, page_context: DataFrame) -> DataFrame:
    """Count linked, ambiguous and unlinked events per collector date.

    The models exclude events with multiple page view IDs (ambiguous) or none (unlinked).
    """
    event_dates = events.groupBy("event_id").agg(
        truncate_to_date(F.min("collector_tstamp")).alias("collector_date")
    )
    return (
        join_one_to_one(event_dates, page_view_links(page_context), "event_id", "left")
        .groupBy("collector_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~F.col("is_ambiguous")).alias("linked"),
            F.count_if("is_ambiguous").alias("ambiguous"),
            F.count_if(F.col("is_ambiguous").isNull()).alias("unlinked"),
        )
        .withColumn("linked_share", F.col("linked") / F.col("events"))
    )


def count_distinct_by_day(df: DataFrame, timestamp_col: str, key: str) -> DataFrame:
    """Count distinct ``key`` values per date, returning ``batch_date`` and ``value`` columns."""
    return df.groupBy(truncate_to_date(timestamp_col).alias("batch_date")).agg(
        F.count_distinct(key).alias("value")
    )


def find_page_view_count_mismatches(events: DataFrame) -> DataFrame:
    """Find sessions whose page view count differs from the tracker's, a sign of missing or duplicate events."""
    page_views = events.filter(
        has_event_name(PAGE_VIEW) & F.col("domain_sessionid").isNotNull()
    )
    return find_aggregate_mismatches(
        deduplicate_events(page_views, "domain_sessionid", "visit_page_number"),
        ["domain_sessionid"],
        F.count("*").alias("page_views"),
        F.max("visit_page_number").alias("max_page_number"),
    )
