"""Entry points for running the web models on a source directory.

Queries that store their result overwrite the table at ``target``, or create one in the shared scratch directory.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.clock import timestamp_literal
from tallyloom.operators.naming import standardize_column_names
from tallyloom.operators.sessions import DEFAULT_TIMEOUT
from tallyloom.plans.identity.stitching import identity_map
from tallyloom.plans.web import (
    bots,
    channels,
    content,
    interactions,
    jobs,
    page_views,
    sessions,
    star,
    timeouts,
)
from tallyloom.plans.web.behaviour import page_steps, weekly_retention
from tallyloom.plans.web.events import (
    ACQUISITION_COLUMNS,
    DEVICE_ID,
    PAGE_COLUMNS,
    TRANSACTION,
)
from tallyloom.plans.web.jobs import read_tracking
from tallyloom.sources.layout import BUCKET, DEFAULT_BUCKETS, replace_clustered
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.tables import Table

ENGAGEMENT_RULES = {
    "default": sessions.DEFAULT_ENGAGEMENT,
    "multi_page": "page_views > 1",
    "paid_reader": "marketing_medium = 'cpc' AND time_engaged_in_s > 0",
}


def web_page_views(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the page views table: one row per non-bot page view."""
    return _table(spark, target, "page_views").replace(
        page_views.page_views(*read_tracking(spark, source_dir))
    )


def web_sessions(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    timeout: timedelta = DEFAULT_TIMEOUT,
    engaged_when: sessions.EngagementRule = sessions.DEFAULT_ENGAGEMENT,
) -> DataFrame:
    """Build and store the sessions table."""
    sessions_df = _sessions(
        spark, source_dir, timeout=timeout, engaged_when=engaged_when
    )
    return _table(spark, target, "sessions").replace(sessions_df)


def web_users(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the users table: lifetime totals and first-touch acquisition."""
    return _table(spark, target, "users").replace(
        sessions.users(_sessions(spark, source_dir))
    )


def channels_daily(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store visitors and engagement by local day, referrer and marketing fields."""
    return jobs.publish_channels(
        _sessions(spark, source_dir), target or new_scratch_path(spark, "channels")
    )


def mapped_channels_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily sessions, visitors and engagement by channel, using the mapping table."""
    mapping = read_source(spark, source_dir, "channel_mapping")
    return channels.daily_mapped_channels(_sessions(spark, source_dir), mapping)


def default_channel_grouping(
    spark: SparkSession, source_dir: str, mapping: DataFrame | None = None
) -> DataFrame:
    """Assign each session a standard acquisition channel, without requiring a mapping table."""
    sessions_df = channels.with_channel_group(_sessions(spark, source_dir), mapping)
    return sessions_df.select(
        DEVICE_ID,
        "session_index",
        "session_start",
        "referer_medium",
        "marketing_medium",
        "channel",
    )


def page_flow(
    spark: SparkSession, source_dir: str, timeout: timedelta = DEFAULT_TIMEOUT
) -> DataFrame:
    """Report session entry pages, page-to-page transitions and exit pages."""
    return page_steps(
        _materialize_page_views(
            spark, source_dir, "scroll_depth", "os_timezone", *ACQUISITION_COLUMNS
        ),
        timeout,
    )


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly cohort retention of stitched users by first-touch medium."""
    return weekly_retention(_sessions(spark, source_dir))


def campaign_performance(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the daily reach and engagement of each campaign."""
    return _table(spark, target, "campaigns").replace(
        channels.daily_campaigns(_sessions(spark, source_dir))
    )


def content_performance(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    conversion_event: str = TRANSACTION,
) -> DataFrame:
    """Build and store the popularity, engagement and conversion rate of each page."""
    views = _materialize_page_views(
        spark, source_dir, "os_timezone", *ACQUISITION_COLUMNS
    )
    pages = content.page_performance(
        views, _events(spark, source_dir), conversion_event
    )
    return _table(spark, target, "content").replace(pages)


def web_model_run(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the full web model and report each table's row count and engaged seconds."""
    return jobs.table_totals(
        jobs.run_model(spark, source_dir, target or new_scratch_path(spark, "web"))
    )


def web_model_incremental(
    spark: SparkSession,
    source_dir: str,
    runs: Sequence[datetime | None] = (
        datetime(2020, 11, 1),
        datetime(2020, 11, 24),
        None,
        None,
    ),
) -> DataFrame:
    """Backfill sessions incrementally. Each run sees rows that arrived before its cutoff, or all rows for None."""
    events, context = read_tracking(spark, source_dir)
    target = new_scratch_path(spark, "web")
    for cutoff in runs:
        snapshots = _before(events, "collector_tstamp", cutoff), _before(
            context, "root_tstamp", cutoff
        )
        jobs.update_sessions(*snapshots, target)
    return Table(spark, f"{target}/sessions").read()


def page_view_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each page view within its device's history and within its session."""
    views = _materialize_page_views(
        spark,
        source_dir,
        "scroll_depth",
        "os_timezone",
        *PAGE_COLUMNS,
        *ACQUISITION_COLUMNS,
    )
    return sessions.number_page_views(views).select(
        "page_view_id",
        DEVICE_ID,
        "page_view_start",
        "session_index",
        "page_view_index",
        "page_view_in_session_index",
    )


def engagement_rule_comparison(
    spark: SparkSession,
    source_dir: str,
    rules: Mapping[str, sessions.EngagementRule] = ENGAGEMENT_RULES,
) -> DataFrame:
    """Compare definitions of an engaged session by referrer medium."""
    return sessions.compare_engagement_rules(_sessions(spark, source_dir), rules)


def interactions_flat_table(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Store link, form and social interactions as one wide table."""
    views = page_views.stitch_users(
        _materialize_page_views(
            spark, source_dir, "scroll_depth", "os_timezone", "referer_url"
        )
    )
    interactions_df = interactions.flatten_interactions(
        *read_tracking(spark, source_dir), views
    )
    return _table(spark, target, "interactions").replace(interactions_df)


def page_view_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the events that belong to exactly one page view, with their ``page_view_id``."""
    events, context = read_tracking(spark, source_dir)
    event_cols = ("event_name", "derived_tstamp", DEVICE_ID)
    return page_views.with_page_view(
        events.select("event_id", *event_cols), context
    ).select("event_id", "page_view_id", *event_cols)


def page_view_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each page view's first and last timestamps and engaged seconds."""
    return page_views.engaged_time(*read_tracking(spark, source_dir))


def page_view_scroll_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the maximum scroll depth of each page view."""
    return page_views.scroll_depths(*read_tracking(spark, source_dir))


def bot_event_flags(
    spark: SparkSession, source_dir: str, markers: Sequence[str] = bots.BOT_MARKERS
) -> DataFrame:
    """Flag the events whose user agent contains any of ``markers``."""
    return bots.flag_bots(_events(spark, source_dir), markers)


def bot_pattern_filter(
    spark: SparkSession, source_dir: str, pattern: str = bots.BOT_PATTERN
) -> DataFrame:
    """Drop the events whose user agent matches ``pattern``."""
    non_bot_events = bots.drop_bots(_events(spark, source_dir), pattern)
    return non_bot_events.select(
        "event_id", "event_name", "derived_tstamp", DEVICE_ID, "useragent"
    )


def referrer_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page view's referrer and parse its URL into components."""
    return channels.extract_referrer_fields(_events(spark, source_dir))


def channel_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each landing page view to a channel using the mapping table."""
    return channels.assign_channels(
        _events(spark, source_dir), read_source(spark, source_dir, "channel_mapping")
    )


def events_standard_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename the event columns to follow the project's naming conventions."""
    return standardize_column_names(_events(spark, source_dir))


def events_clustered_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Store the events bucketed by device and sorted by time, and return each event with its bucket."""
    events = _events(spark, source_dir)
    target = target or new_scratch_path(spark, "events")
    clustered_events = replace_clustered(
        events, target, DEVICE_ID, "derived_tstamp", buckets, distinct=True
    )
    return clustered_events.select(
        "event_id", DEVICE_ID, "derived_tstamp", "event_name", BUCKET
    )


def web_star_schema(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Store page views and interactions as a star schema, and return the facts joined to their dimensions."""
    target = target or new_scratch_path(spark, "star")
    star.publish_star(_events(spark, source_dir), target)
    return star.read_star(spark, target)


def link_click_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count clicks and stitched users for each link on each page."""
    events = _events(spark, source_dir)
    return interactions.link_clicks(events, identity_map(events))


def form_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the edits and submissions of each form in each page view."""
    events, context = read_tracking(spark, source_dir)
    return interactions.form_activity(events, context, identity_map(events))


def social_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count likes, shares and stitched users for each object and network."""
    events = _events(spark, source_dir)
    return interactions.social_activity(events, identity_map(events))


def sessionize_events(
    spark: SparkSession, source_dir: str, timeout: timedelta = DEFAULT_TIMEOUT
) -> DataFrame:
    """Assign events to sessions using an inactivity timeout."""
    return timeouts.event_sessions(_events(spark, source_dir), timeout)


def event_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the seconds between each event and the previous event on the same device."""
    return timeouts.gaps_between_events(_events(spark, source_dir))


def page_view_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the seconds between each page view and the previous page view on the same device."""
    return timeouts.gaps_between_page_views(*read_tracking(spark, source_dir))


def session_timeout_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how session counts and lengths change with the timeout."""
    return timeouts.compare_timeouts(_events(spark, source_dir))


def approx_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distribution of time between page views by device type."""
    return timeouts.gap_quantiles(_events(spark, source_dir))


def learned_session_timeout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn a session timeout for each device type."""
    return timeouts.learn_timeouts(_events(spark, source_dir))


def approx_channel_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each channel's distinct visitors per day and over the trailing 28 days."""
    return channels.estimate_channel_reach(_events(spark, source_dir))


def approx_popular_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the pages with at least 0.5% of all views."""
    return content.popular_pages(_events(spark, source_dir))


def content_conversion_correlation(
    spark: SparkSession, source_dir: str, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Compute the correlation between viewing each page and converting."""
    return content.conversion_correlation(_events(spark, source_dir), conversion_event)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "web_events")


def _materialize_page_views(
    spark: SparkSession, source_dir: str, *drop_cols: str
) -> DataFrame:
    """Materialize unstitched page views for reuse. ``drop_cols`` are pruned from the scan."""
    return materialize(
        page_views.unstitched_page_views(*read_tracking(spark, source_dir)).drop(
            *drop_cols
        ),
        "page_views",
    )


def _sessions(spark: SparkSession, source_dir: str, **session_options) -> DataFrame:
    return sessions.sessions(
        _materialize_page_views(spark, source_dir, "scroll_depth", *PAGE_COLUMNS),
        **session_options,
    )


def _table(spark: SparkSession, target: str | None, label: str) -> Table:
    return Table(spark, target or new_scratch_path(spark, label))


def _before(df: DataFrame, arrival_col: str, cutoff: datetime | None) -> DataFrame:
    return df.filter(F.col(arrival_col) < timestamp_literal(cutoff)) if cutoff else df
