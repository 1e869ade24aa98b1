"""Visitor behaviour models: page transitions and cohort retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.clock import (
    DAY,
    truncate_to_date,
    to_interval,
    to_bucket_index,
    from_bucket_index,
)
from tallyloom.functions.columns import is_true
from tallyloom.operators.joins import join_null_safe
from tallyloom.operators.ordered import lead_value, order_within_keys
from tallyloom.operators.sessions import DEFAULT_TIMEOUT, number_sessions
from tallyloom.plans.web.events import (
    DEVICE_ID,
    PAGE_COLUMNS,
    ATTRIBUTED_USER_ID,
    has_device,
)
from tallyloom.sources.scratch import materialize

_WEEK = 7 * DAY


def page_steps(
    page_views: DataFrame, timeout: timedelta = DEFAULT_TIMEOUT
) -> DataFrame:
    """Count session entries, page-to-page moves and exits for each page.

    ``step_share`` is an entry's share of all entries, or a move's or exit's share of all moves and exits
    from the same page.
    """
    page = F.struct(
        *[F.col(name).alias(name.removeprefix("page_")) for name in PAGE_COLUMNS]
    )
    device_views = page_views.filter(has_device()).select(
        DEVICE_ID, "page_view_start", "page_view_id", page.alias("page")
    )
    ordered_views = order_within_keys(
        device_views, [DEVICE_ID], ["page_view_start", "page_view_id"]
    ).extend(next_page=lead_value("page"), next_start=lead_value("page_view_start"))

    def build_step(step_type: str, from_page: Column, to_page: Column) -> Column:
        return F.struct(
            F.lit(step_type).alias("step_type"),
            from_page.alias("from"),
            to_page.alias("to"),
        )

    current_page = F.col("page")
    null_page = F.lit(None)
    session_continues = is_true(
        F.col("next_start") - F.col("page_view_start") <= to_interval(timeout)
    )
    entry_step = F.when(
        F.col("in_session_index") == 1, build_step("entry", null_page, current_page)
    )
    outgoing_step = F.when(
        session_continues, build_step("move", current_page, F.col("next_page"))
    ).otherwise(build_step("exit", current_page, null_page))
    step_counts = (
        number_sessions(ordered_views, "page_view_start", timeout)
        .select(
            DEVICE_ID, "session_index", F.inline(F.array(entry_step, outgoing_step))
        )
        .filter(F.col("step_type").isNotNull())
        .groupBy("step_type", "from", "to")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct(DEVICE_ID, "session_index").alias("sessions"),
        )
    )
    steps = materialize(step_counts, "page_steps")
    totals = steps.groupBy("from").agg(F.sum("step_count").alias("total"))
    return join_null_safe(steps, totals, ["from"], "inner").select(
        "step_type",
        *[
            F.col(direction)[url_part].alias(f"{direction}_{url_part}")
            for direction in ("from", "to")
            for url_part in ("urlhost", "urlpath")
        ],
        "step_count",
        "sessions",
        (F.col("step_count") / F.col("total")).alias("step_share"),
    )


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute active users, sessions and retention rate per cohort and week since the first session.

    Stitched users are assigned to cohorts by the week (starting Monday, UTC) and referrer medium of their
    first session. Sessions are pre-aggregated by week, so each user has at most one row per week.
    """
    session_struct = F.struct("session_start", DEVICE_ID, "referer_medium")
    first_week = to_bucket_index(_WEEK, "first.session_start")
    cohort_users = F.max("active_users").over(
        Window.partitionBy("cohort_week", "referer_medium")
    )
    return (
        sessions.groupBy(
            ATTRIBUTED_USER_ID, to_bucket_index(_WEEK, "session_start").alias("week")
        )
        .agg(F.count("*").alias("sessions"), F.min(session_struct).alias("first"))
        .groupBy(ATTRIBUTED_USER_ID)
        .agg(
            F.min("first").alias("first"),
            F.collect_list(F.struct("week", "sessions")).alias("weeks"),
        )
        .select("first", F.inline("weeks"))
        .groupBy(
            truncate_to_date(from_bucket_index(_WEEK, first_week)).alias("cohort_week"),
            "first.referer_medium",
            (F.col("week") - first_week).cast("int").alias("week_number"),
        )
        .agg(F.count("*").alias("active_users"), F.sum("sessions").alias("sessions"))
        .withColumn("cohort_users", cohort_users)
        .select(
            "cohort_week",
            "referer_medium",
            "week_number",
            "cohort_users",
            "active_users",
            "sessions",
        )
        .withColumn("retention_rate", F.col("active_users") / F.col("cohort_users"))
    )
