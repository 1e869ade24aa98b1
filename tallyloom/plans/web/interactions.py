"""On-page interaction models: link clicks, form activity and social interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_null_safe
from tallyloom.plans.identity.stitching import with_attributed_user
from tallyloom.plans.web.events import (
    CHANGE_FORM,
    DEVICE_ID,
    INTERACTION_EVENTS,
    LINK_CLICK,
    PAGE_COLUMNS,
    SOCIAL_INTERACTION,
    SUBMIT_FORM,
    ATTRIBUTED_USER_ID,
    deduplicate_events,
    has_event_name,
)
from tallyloom.plans.web.page_views import with_page_view


def link_clicks(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Count clicks and distinct stitched users per page and link. ``identities`` maps devices to users."""
    clicks = deduplicate_events(
        events.filter(has_event_name(LINK_CLICK)),
        DEVICE_ID,
        "user_id",
        "derived_tstamp",
        *PAGE_COLUMNS,
        "target_url",
    )
    return (
        with_attributed_user(clicks, identities)
        .groupBy(*PAGE_COLUMNS, "target_url")
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct(ATTRIBUTED_USER_ID).alias("users"),
            F.min("derived_tstamp").alias("first_click_at"),
            F.max("derived_tstamp").alias("last_click_at"),
        )
    )


def social_activity(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Count interactions and distinct stitched users per social network, action and target URL."""
    group_cols = ("social_network", "social_action", "target_url")
    social_events = deduplicate_events(
        events.filter(has_event_name(SOCIAL_INTERACTION)),
        DEVICE_ID,
        "user_id",
        *group_cols,
    )
    return (
        with_attributed_user(social_events, identities)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("interactions"),
            F.count_distinct(ATTRIBUTED_USER_ID).alias("users"),
        )
    )


def form_activity(
    events: DataFrame, page_context: DataFrame, identities: DataFrame
) -> DataFrame:
    """Aggregate edits and submissions per page view and form, attributed to the user of the first form event."""
    form_events = events.filter(has_event_name(CHANGE_FORM, SUBMIT_FORM)).select(
        "event_id",
        "event_name",
        "derived_tstamp",
        DEVICE_ID,
        "user_id",
        "form_id",
        "form_field",
    )
    aggregations = {
        "edits": F.count_if(has_event_name(CHANGE_FORM)),
        "fields_edited": F.count_distinct(
            F.when(has_event_name(CHANGE_FORM), F.col("form_field"))
        ),
        "submissions": F.count_if(has_event_name(SUBMIT_FORM)),
        "submitted": F.bool_or(has_event_name(SUBMIT_FORM)),
        "first_at": F.min("derived_tstamp"),
        "last_at": F.max("derived_tstamp"),
    }
    form_stats = (
        with_page_view(form_events, page_context)
        .groupBy("page_view_id", "form_id")
        .agg(
            F.min_by(
                F.struct(DEVICE_ID, "user_id"), F.struct("derived_tstamp", "event_id")
            ).alias("first_event"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("*", "first_event.*")
    )
    return with_attributed_user(form_stats, identities).select(
        "page_view_id", "form_id", ATTRIBUTED_USER_ID, *aggregations
    )


def flatten_interactions(
    events: DataFrame, page_context: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Return each interaction on a non-bot page view, enriched with that page view's attributes."""
    event_cols = (
        "event_id",
        "event_name",
        "derived_tstamp",
        "target_url",
        "form_id",
        "social_network",
        "social_action",
    )
    page_view_cols = (
        DEVICE_ID,
        ATTRIBUTED_USER_ID,
        "page_view_start",
        "time_engaged_in_s",
        *PAGE_COLUMNS,
        "referer_medium",
        "marketing_campaign",
    )
    interactions = with_page_view(
        events.filter(has_event_name(*INTERACTION_EVENTS)).select(*event_cols),
        page_context,
    )
    return join_null_safe(
        interactions,
        page_views.select("page_view_id", *page_view_cols),
        ["page_view_id"],
        "inner",
    )
