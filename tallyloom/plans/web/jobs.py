"""Jobs that publish the web model and incrementally update its page views and sessions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import null_to_zero
from tallyloom.operators.increments import (
    detect_source_changes,
    to_watermark_properties,
)
from tallyloom.operators.joins import (
    anti_join,
    bloom_semi_join,
    semi_join,
    sift,
    union_all,
)
from tallyloom.operators.sessions import DEFAULT_TIMEOUT
from tallyloom.plans.web.bots import BOT_MARKERS
from tallyloom.plans.web.channels import LOCAL_DATE, daily_channels
from tallyloom.plans.web.events import (
    DEVICE_ID,
    PAGE_VIEW,
    ATTRIBUTED_USER_ID,
    has_device,
    has_event_name,
)
from tallyloom.plans.web.links import (
    ARRIVAL_DATE,
    build_links,
    get_affected_page_views,
    read_linked_tracking,
    update_links,
)
from tallyloom.plans.web.page_views import (
    EVENT_COLUMNS,
    page_views,
    stitch_users,
    unstitched_page_views,
)
from tallyloom.plans.web.sessions import (
    DEFAULT_ENGAGEMENT,
    EngagementRule,
    sessions,
    users,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.layout import BUCKET, replace_clustered
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table, partition_by_date


@dataclass(frozen=True)
class WebSettings:
    """Configurable business rules for sessionization, engagement and bot detection."""

    timeout: timedelta = DEFAULT_TIMEOUT
    engaged_when: EngagementRule = DEFAULT_ENGAGEMENT
    bot_markers: Sequence[str] = BOT_MARKERS


DEFAULT_SETTINGS = WebSettings()


def read_tracking(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw events and their page context."""
    return read_source(spark, source_dir, "web_events"), read_source(
        spark, source_dir, "web_page_context"
    )


def run_model(
    spark: SparkSession,
    source_dir: str,
    target: str,
    settings: WebSettings = DEFAULT_SETTINGS,
    incremental: bool = False,
    lookback: timedelta = timedelta(0),
) -> dict[str, DataFrame]:
    """Publish page views, sessions, users and channels, each built from its stored upstream table.

    All four are fully refreshed by default. With ``incremental``, page views and sessions are updated instead.
    """
    update_sessions(
        *read_tracking(spark, source_dir),
        target,
        settings,
        lookback,
        full_refresh=not incremental,
    )
    tables = {
        name: Table(spark, f"{target}/{name}").read()
        for name in ("page_views", "sessions")
    }
    tables["users"], tables["channels"] = run_concurrently(
        spark,
        lambda: Table(spark, f"{target}/users").replace(users(tables["sessions"])),
        lambda: publish_channels(tables["sessions"], f"{target}/channels"),
    )
    return tables


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and total engaged seconds.

    Engaged seconds must reconcile between sessions and its downstream tables.
    """
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            null_to_zero(F.sum("time_engaged_in_s")).alias("time_engaged_in_s"),
        )
        for name, df in tables.items()
    )


def publish_channels(sessions_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the channels table, clustered for queries that filter by medium and date range."""
    channels = materialize(daily_channels(sessions_df), "channels")
    return replace_clustered(channels, path, "referer_medium", LOCAL_DATE).drop(BUCKET)


def update_sessions(
    events: DataFrame,
    context: DataFrame,
    target: str,
    settings: WebSettings = DEFAULT_SETTINGS,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
) -> None:
    """Update the stored page views and sessions to match the result of a full refresh.

    Only page views with a new event or context row are recomputed, and only their devices are
    restitched and resessionized. From the raw tables, an incremental run reads the arrival
    timestamps, the new rows, and the dates on which those page views' events arrived. Rows loaded
    out of order are detected, and rows within ``lookback`` are always reprocessed.
    Watermarks are committed last, with the sessions, and the set of affected rows depends only on
    the sources, so the next run recovers from an interrupted one.
    """
    spark = events.sparkSession
    view_table = Table(
        spark, f"{target}/page_views", _partition_by_week("page_view_start")
    )
    session_table = Table(
        spark, f"{target}/sessions", _partition_by_week("session_start")
    )
    link_table = Table(spark, f"{target}/links", _partition_by_week(ARRIVAL_DATE))

    properties = session_table.properties()
    cursors = {
        "events": events.select("collector_tstamp"),
        "context": context.select("root_tstamp"),
    }
    changes = detect_source_changes(cursors, properties)
    is_same_build = properties.get("settings") == repr(settings) and properties[
        "build"
    ] == view_table.properties().get("build")
    if (
        full_refresh
        or not is_same_build
        or any(change.lost_rows for change in changes.values())
    ):
        build = {"settings": repr(settings), "build": uuid4().hex}
        views = view_table.replace(
            page_views(events, context, settings.bot_markers), build
        )
        session_table.replace(
            sessions(views, settings.timeout, settings.engaged_when),
            build | to_watermark_properties(changes),
        )
    elif lookback or any(change.changed for change in changes.values()):
        increments = changes["events"].rows(events, lookback), changes["context"].rows(
            context, lookback
        )
        # Build the link table lazily, on the first incremental run after a full refresh.
        if link_table.properties().get("build") != properties["build"]:
            affected_ids = get_affected_page_views(
                link_table.replace(
                    build_links(events, context), {"build": properties["build"]}
                ),
                *increments,
            )
        else:
            affected_ids = update_links(link_table, *increments)
        links = materialize(
            bloom_semi_join(link_table.read(), affected_ids), "touched_links"
        )
        old_views, views, devices = _recompute_page_views(
            events, links, view_table.read(), affected_ids, settings
        )
        stitched = view_table.upsert(
            stitch_users(views), ["page_view_id"], replacing=old_views
        )
        new_sessions = sessions(stitched, settings.timeout, settings.engaged_when)
        old_sessions = materialize(
            bloom_semi_join(session_table.read(), devices), "old_sessions"
        )
        session_table.upsert(
            new_sessions,
            [DEVICE_ID],
            to_watermark_properties(changes),
            replacing=old_sessions,
        )


def _partition_by_week(time_col: str) -> str:
    return f"trunc({partition_by_date(time_col)}, 'week')"


def _recompute_page_views(
    events: DataFrame,
    links: DataFrame,
    stored_views: DataFrame,
    affected_ids: DataFrame,
    settings: WebSettings,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the stored page views to replace, their unstitched replacements, and the affected devices.

    ``links`` holds the links for the page views in ``affected_ids``. The affected devices include
    every device ever associated with those page views.
    """
    candidates, context = read_linked_tracking(links, events)
    view_events = materialize(candidates.select(*EVENT_COLUMNS), "members")
    start_events = semi_join(
        view_events.filter(has_event_name(PAGE_VIEW) & has_device()),
        links.select("event_id"),
    )
    devices = materialize(start_events.select(DEVICE_ID).distinct(), "devices")
    with_device = stored_views.filter(has_device())
    without_device = stored_views.filter(~has_device())
    affected_views = bloom_semi_join(with_device, devices).unionByName(
        semi_join(without_device, affected_ids)
    )
    old_views = materialize(affected_views, "old_views")
    possibly_stale, unchanged = sift(old_views.drop(ATTRIBUTED_USER_ID), affected_ids)
    recomputed = unstitched_page_views(view_events, context, settings.bot_markers)
    return (
        old_views,
        materialize(
            union_all([unchanged, anti_join(possibly_stale, affected_ids), recomputed]),
            "device_views",
        ),
        devices,
    )
