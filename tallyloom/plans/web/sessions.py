"""Sessions and users, rolled up from page views."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import to_local_time
from tallyloom.functions.columns import is_true, sum_columns
from tallyloom.operators.ordered import order_within_keys
from tallyloom.operators.sessions import DEFAULT_TIMEOUT, number_sessions
from tallyloom.plans.identity.stitching import with_attributed_user
from tallyloom.plans.web.events import (
    ACQUISITION_COLUMNS,
    DEVICE_ID,
    ATTRIBUTED_USER_ID,
    has_device,
)
from tallyloom.plans.web.page_views import get_latest_user_per_device

# A predicate on session columns, given as a SQL expression or a Column.
EngagementRule = str | Column

# Default definition of an engaged session.
DEFAULT_ENGAGEMENT = (
    "(page_views > 2 AND time_engaged_in_s > 59) OR engaged_page_views > 0"
)

COLUMNS = (
    DEVICE_ID,
    "session_index",
    ATTRIBUTED_USER_ID,
    "session_start",
    "session_end",
    "session_local_time",
    "page_views",
    "engaged_page_views",
    "bounced_page_views",
    "time_engaged_in_s",
    "user_engaged",
    "user_bounced",
    *ACQUISITION_COLUMNS,
)


def number_page_views(
    views: DataFrame, timeout: timedelta = DEFAULT_TIMEOUT
) -> DataFrame:
    """Number page views within each device and session, dropping those without a device."""
    ordered = order_within_keys(
        views.filter(has_device()), [DEVICE_ID], ["page_view_start", "page_view_id"]
    )
    return number_sessions(ordered, "page_view_start", timeout).withColumnsRenamed(
        {
            "row_index": "page_view_index",
            "in_session_index": "page_view_in_session_index",
        }
    )


def sessions(
    views: DataFrame,
    timeout: timedelta = DEFAULT_TIMEOUT,
    engaged_when: EngagementRule = DEFAULT_ENGAGEMENT,
) -> DataFrame:
    """Sessionize page views, returning one row per device and session.

    If the page views are unstitched, users are stitched at the session level, which has far fewer rows.
    """
    sessions_df = aggregate_sessions(number_page_views(views, timeout))
    if ATTRIBUTED_USER_ID not in sessions_df.columns:
        sessions_df = with_attributed_user(
            sessions_df, get_latest_user_per_device(views)
        )
    return (
        sessions_df.withColumn(
            "session_local_time",
            to_local_time(views.sparkSession, "session_start", "os_timezone"),
        )
        .withColumn(
            "user_bounced",
            (F.col("page_views") == 1) & (F.col("bounced_page_views") == 1),
        )
        .withColumn("user_engaged", _matches_rule(engaged_when))
        .select(*COLUMNS)
    )


def aggregate_sessions(numbered_views: DataFrame) -> DataFrame:
    """Aggregate numbered page views by session, taking user and acquisition attributes from the first view.

    The job fails if a session's view count differs from its highest in-session index.
    """
    index = F.col("page_view_in_session_index")
    attributes = F.struct(
        (
            ATTRIBUTED_USER_ID
            if ATTRIBUTED_USER_ID in numbered_views.columns
            else "user_id"
        ),
        "os_timezone",
        *ACQUISITION_COLUMNS,
    )
    mismatch_error = F.raise_error(
        "a session's view count differs from its highest in-session index"
    )
    return (
        numbered_views.groupBy(DEVICE_ID, "session_index")
        .agg(
            F.min("page_view_start").alias("session_start"),
            F.max("page_view_end").alias("session_end"),
            F.when(F.count("*") == F.max(index), F.count("*"))
            .otherwise(mismatch_error)
            .alias("page_views"),
            F.count_if("engaged").alias("engaged_page_views"),
            F.count_if("bounced").alias("bounced_page_views"),
            F.sum("time_engaged_in_s").alias("time_engaged_in_s"),
            F.any_value(F.when(index == 1, attributes), True).alias("first_view"),
        )
        .select("*", "first_view.*")
        .drop("first_view")
    )


def users(sessions_df: DataFrame) -> DataFrame:
    """Return one row per stitched user, with lifetime totals and first-touch acquisition."""
    first_touch = F.min_by(
        F.struct(*ACQUISITION_COLUMNS), F.struct("session_start", DEVICE_ID)
    )
    return (
        sessions_df.groupBy(ATTRIBUTED_USER_ID)
        .agg(
            F.count_distinct(DEVICE_ID).alias("devices"),
            F.count("*").alias("sessions"),
            *sum_columns(["page_views", "time_engaged_in_s"]),
            F.min("session_start").alias("first_session_start"),
            F.max("session_end").alias("last_session_end"),
            first_touch.alias("first_touch"),
        )
        .select("*", "first_touch.*")
        .drop("first_touch")
    )


def compare_engagement_rules(
    sessions_df: DataFrame,
    rules: Mapping[str, EngagementRule],
    group_col: str = "referer_medium",
) -> DataFrame:
    """Count the sessions that match each engagement rule, in a single aggregation."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(_matches_rule(rule)).alias("engaged_sessions"),
        )
        for name, rule in rules.items()
    ]
    return (
        sessions_df.groupBy(group_col)
        .agg(F.count("*").alias("sessions"), F.array(*rule_counts).alias("outcomes"))
        .select(group_col, "sessions", F.inline("outcomes"))
        .select("rule_name", group_col, "sessions", "engaged_sessions")
        .withColumn("engaged_share", F.col("engaged_sessions") / F.col("sessions"))
    )


def _matches_rule(rule: EngagementRule) -> Column:
    return is_true(F.expr(rule) if isinstance(rule, str) else rule)
