"""Inactivity gap analysis for choosing a session timeout."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import seconds_between
from tallyloom.functions.columns import null_to_zero
from tallyloom.operators.distributions import find_best_split
from tallyloom.operators.ordered import order_within_keys
from tallyloom.operators.sessions import (
    DEFAULT_TIMEOUT,
    aggregate_activity_spans,
    merge_spans,
    number_sessions,
    with_gaps,
)
from tallyloom.plans.web.events import (
    DEVICE_ID,
    PAGE_VIEW,
    deduplicate_events,
    has_device,
    has_event_name,
)
from tallyloom.plans.web.page_views import with_page_view
from tallyloom.sources.scratch import materialize


def event_sessions(
    events: DataFrame, timeout: timedelta = DEFAULT_TIMEOUT
) -> DataFrame:
    """Assign a session to each event that has a device."""
    activity = events.filter(has_device()).select(
        "event_id", DEVICE_ID, "derived_tstamp"
    )
    ordered = order_within_keys(
        activity, [DEVICE_ID], ["derived_tstamp", "event_id"], distinct=True
    )
    sessionized = number_sessions(ordered, "derived_tstamp", timeout)
    return sessionized.select(*activity.columns, "session_index", "session_start")


def gaps_between_events(events: DataFrame) -> DataFrame:
    """For each event, return the previous event on the same device and the gap in seconds."""
    gaps = with_gaps(
        events.select("event_id", DEVICE_ID, "derived_tstamp"),
        DEVICE_ID,
        "derived_tstamp",
        "event_id",
    )
    return gaps.select(
        "event_id", DEVICE_ID, F.col("previous_id").alias("previous_event_id"), "gap_s"
    )


def gaps_between_page_views(events: DataFrame, context: DataFrame) -> DataFrame:
    """For each page view, return the seconds since the previous page view started on the same device."""
    start_events = (
        with_page_view(
            events.filter(has_event_name(PAGE_VIEW)).select(
                "event_id", "derived_tstamp", DEVICE_ID
            ),
            context,
        )
        .groupBy("page_view_id")
        .agg(F.min(F.struct("derived_tstamp", "event_id", DEVICE_ID)).alias("first"))
        .select(
            "page_view_id",
            f"first.{DEVICE_ID}",
            F.col("first.derived_tstamp").alias("min_tstamp"),
        )
    )
    gaps = with_gaps(
        materialize(start_events, "openings"), DEVICE_ID, "min_tstamp", "page_view_id"
    )
    return gaps.select(
        *start_events.columns, F.col("gap_s").alias("time_between_page_view_in_s")
    )


def compare_timeouts(
    events: DataFrame, minutes: Sequence[int] = (5, 15, 30, 60, 120)
) -> DataFrame:
    """Sessionize page view events with each timeout and report session counts and lengths.

    Events are pre-aggregated once into activity spans that even the shortest timeout cannot split.
    The spans are repartitioned by device before being exploded to one row per timeout.
    """
    views = deduplicate_events(
        _page_views_with_device(events), DEVICE_ID, "derived_tstamp"
    )
    spans = aggregate_activity_spans(
        views,
        [DEVICE_ID],
        "derived_tstamp",
        timedelta(minutes=min(minutes)),
        views=F.count("*"),
    )
    timeouts = F.explode(F.lit(sorted(set(minutes)))).alias("timeout_minutes")
    timeout = F.make_dt_interval(mins="timeout_minutes")
    metrics = (
        merge_spans(
            spans.repartition(DEVICE_ID).select("*", timeouts),
            [DEVICE_ID, "timeout_minutes"],
            timeout,
            ["views"],
        )
        .groupBy("timeout_minutes")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("views") == 1).alias("single_view_sessions"),
            F.avg("views").alias("avg_page_views"),
            F.avg(seconds_between("session_start", "session_end")).alias(
                "avg_duration_s"
            ),
        )
    )
    all_timeouts = events.sparkSession.range(1, numPartitions=1).select(timeouts)
    return all_timeouts.join(metrics, "timeout_minutes", "left").withColumns(
        {name: null_to_zero(name) for name in ("sessions", "single_view_sessions")}
    )


def gap_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the time between page views per device type, using a quantile sketch."""
    estimates = F.percentile_approx(
        "gap_s", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        _page_view_gaps(events)
        .groupBy("dvce_type")
        .agg(
            F.count("*").alias("gaps"),
            F.lit(list(percentiles)).alias("pct"),
            estimates.alias("gap_s"),
        )
        .select("dvce_type", "gaps", F.inline(F.arrays_zip("pct", "gap_s")))
        .select("dvce_type", "pct", "gaps", "gap_s")
    )


def learn_timeouts(events: DataFrame) -> DataFrame:
    """For each device type, find the timeout that best separates short and long gaps on a log scale."""
    return find_best_split(
        _page_view_gaps(events), ["dvce_type"], "gap_s", F.log1p("gap_s")
    ).select(
        "dvce_type",
        F.col("rows_total").alias("gaps"),
        F.col("threshold").alias("timeout_s"),
        F.col("rows_below").alias("short_gaps"),
    )


def _page_views_with_device(events: DataFrame) -> DataFrame:
    return events.filter(has_event_name(PAGE_VIEW) & has_device())


def _page_view_gaps(events: DataFrame) -> DataFrame:
    views = _page_views_with_device(events).select(
        "event_id", DEVICE_ID, "derived_tstamp", "dvce_type"
    )
    return with_gaps(views, DEVICE_ID, "derived_tstamp", "event_id").filter(
        F.col("gap_s").isNotNull()
    )
