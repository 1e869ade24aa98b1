"""Page views: event linking, engagement metrics and acquisition attributes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import MICROSECOND, SECOND, to_bucket_index
from tallyloom.functions.columns import div, null_to_zero
from tallyloom.operators.joins import join_one_to_one, sift
from tallyloom.plans.identity.stitching import (
    get_latest_user_per_key,
    with_attributed_user,
)
from tallyloom.plans.web.bots import BOT_MARKERS, with_bot_flag
from tallyloom.plans.web.events import (
    ACQUISITION_COLUMNS,
    DEVICE_ID,
    MARKETING_COLUMNS,
    PAGE_COLUMNS,
    PAGE_PING,
    PAGE_VIEW,
    ATTRIBUTED_USER_ID,
    has_event_name,
    referer_medium,
)
from tallyloom.sources.scratch import materialize

# Approximate interval between tracker pings while a page is active.
HEARTBEAT_S = 10

# Minimum engaged seconds for a page view to count as engaged.
ENGAGEMENT_THRESHOLD_S = 30

COLUMNS = (
    "page_view_id",
    DEVICE_ID,
    "user_id",
    ATTRIBUTED_USER_ID,
    "page_view_start",
    "page_view_end",
    "time_engaged_in_s",
    "bounced",
    "engaged",
    "scroll_depth",
    *PAGE_COLUMNS,
    "os_timezone",
    *ACQUISITION_COLUMNS,
)

_SCROLL_COLUMNS = ("doc_height", "viewport_height", "scroll_y")
_BITMAP_BITS = 64

# Event columns required to build page views.
EVENT_COLUMNS = (
    *(
        "event_id",
        "event_name",
        "derived_tstamp",
        DEVICE_ID,
        "user_id",
        "useragent",
        "os_timezone",
    ),
    *("referer_url", "refr_medium", "refr_source", "refr_term"),
    *PAGE_COLUMNS,
    *MARKETING_COLUMNS,
    *_SCROLL_COLUMNS,
)


def page_view_links(context: DataFrame) -> DataFrame:
    """Return one ``page_view_id`` per linked ``event_id``, setting ``is_ambiguous`` if there are several."""
    min_id = F.min("page_view_id")
    max_id = F.max("page_view_id")
    return (
        context.filter(F.col("page_view_id").isNotNull())
        .groupBy(F.col("root_id").alias("event_id"))
        .agg((min_id != max_id).alias("is_ambiguous"), min_id.alias("page_view_id"))
    )


def with_page_view(events: DataFrame, context: DataFrame) -> DataFrame:
    """Add ``page_view_id``, keeping one row per event that maps to exactly one page view.

    Both sides are deduplicated by event id before the shuffle, and the join reuses that
    partitioning. Pass only the required columns.
    """
    unambiguous = (
        page_view_links(context).filter(~F.col("is_ambiguous")).drop("is_ambiguous")
    )
    return join_one_to_one(events.dropDuplicates(["event_id"]), unambiguous, "event_id")


def heartbeat(heartbeat_s: int = HEARTBEAT_S) -> Column:
    """Return the time bucket index for page pings, or null for other events."""
    return F.when(
        has_event_name(PAGE_PING),
        to_bucket_index(heartbeat_s * SECOND, "derived_tstamp"),
    ).alias("heartbeat")


def aggregate_page_view_metrics(
    events: DataFrame,
    heartbeat_s: int = HEARTBEAT_S,
    smallest: Sequence[str] = (),
    largest: Sequence[str] = (),
) -> DataFrame:
    """Compute ``event_count``, ``min_tstamp``, ``max_tstamp`` and ``time_engaged_in_s`` per page view.

    ``events`` must include the :func:`heartbeat` column. Distinct heartbeats are counted with 64-bit
    bitmaps, so each page view sends few rows through the second shuffle, and even a very long one
    never needs all its events in one partition. The result also includes the minimum of each numeric
    column in ``smallest`` and the maximum of each in ``largest``.
    """
    time_bounds = F.min("min_tstamp").alias("min_tstamp"), F.max("max_tstamp").alias(
        "max_tstamp"
    )
    min_max_aggs = [F.min(name).alias(name) for name in smallest] + [
        F.max(name).alias(name) for name in largest
    ]
    bitmask = F.expr(f"shiftleft(1L, int(heartbeat % {_BITMAP_BITS}))")
    return (
        events.withColumns(
            {
                "min_tstamp": F.col("derived_tstamp"),
                "max_tstamp": F.col("derived_tstamp"),
            }
        )
        .groupBy("page_view_id", div("heartbeat", _BITMAP_BITS))
        .agg(
            F.count("*").alias("events"),
            F.bit_or(bitmask).alias("heartbeats"),
            *time_bounds,
            *min_max_aggs,
        )
        .groupBy("page_view_id")
        .agg(
            F.sum("events").alias("event_count"),
            *time_bounds,
            (null_to_zero(F.sum(F.bit_count("heartbeats"))) * heartbeat_s).alias(
                "time_engaged_in_s"
            ),
            *min_max_aggs,
        )
    )


def engaged_time(
    events: DataFrame, context: DataFrame, heartbeat_s: int = HEARTBEAT_S
) -> DataFrame:
    """Return each page view's first and last timestamps and engaged seconds."""
    linked_events = with_page_view(
        events.select("event_id", "derived_tstamp", heartbeat(heartbeat_s)), context
    )
    return aggregate_page_view_metrics(linked_events, heartbeat_s).drop("event_count")


def scroll_depths(events: DataFrame, context: DataFrame) -> DataFrame:
    """Return the maximum scroll depth of each page view."""
    return (
        with_page_view(events.select("event_id", *_SCROLL_COLUMNS), context)
        .groupBy("page_view_id")
        .agg(*[F.max(name).alias(name) for name in _SCROLL_COLUMNS])
        .select(
            "page_view_id",
            "doc_height",
            "viewport_height",
            _scroll_offset().alias("max_scroll_y"),
            _scroll_depth(),
        )
    )


def page_views(
    events: DataFrame, context: DataFrame, bot_markers: Sequence[str] = BOT_MARKERS
) -> DataFrame:
    """Return one row per non-bot page view, with its timing, scroll depth, acquisition and stitched user."""
    return stitch_users(
        materialize(unstitched_page_views(events, context, bot_markers), "page_views")
    )


def unstitched_page_views(
    events: DataFrame, context: DataFrame, bot_markers: Sequence[str] = BOT_MARKERS
) -> DataFrame:
    """Page views without ``attributed_user_id``, the one column that depends on other page views.

    Measuring needs only numbers. The long texts join afterwards, from the opening event alone.
    """
    metric_inputs = with_bot_flag(events, bot_markers).select(
        "event_id",
        "derived_tstamp",
        heartbeat(),
        *_SCROLL_COLUMNS,
        has_event_name(PAGE_VIEW).alias("opens"),
        "is_bot",
    )
    # Pack the timestamp and event id into one decimal, since min over a struct needs a sort-based aggregate.
    id_range = F.lit(Decimal(2**_BITMAP_BITS))
    min_id = F.lit(Decimal(-(2 ** (_BITMAP_BITS - 1))))
    sort_key = F.when(
        F.col("opens"),
        to_bucket_index(MICROSECOND, "derived_tstamp") * id_range
        + F.col("event_id")
        - min_id,
    )
    linked_events = with_page_view(metric_inputs, context).withColumn(
        "opening", sort_key
    )
    metrics = (
        aggregate_page_view_metrics(
            linked_events, smallest=["opening"], largest=["is_bot", *_SCROLL_COLUMNS]
        )
        .filter(~F.col("is_bot"))
        .select(
            (F.pmod("opening", id_range) + min_id).cast("long").alias("event_id"),
            "page_view_id",
            F.col("min_tstamp").alias("page_view_start"),
            F.col("max_tstamp").alias("page_view_end"),
            "time_engaged_in_s",
            (F.col("time_engaged_in_s") == 0).alias("bounced"),
            (F.col("time_engaged_in_s") >= ENGAGEMENT_THRESHOLD_S).alias("engaged"),
            _scroll_depth(),
        )
    )
    attributes = events.filter(has_event_name(PAGE_VIEW)).select(
        "event_id",
        DEVICE_ID,
        "user_id",
        *PAGE_COLUMNS,
        "os_timezone",
        "referer_url",
        referer_medium().alias("referer_medium"),
        F.col("refr_source").alias("referer_source"),
        F.col("refr_term").alias("referer_term"),
        *MARKETING_COLUMNS,
    )
    return join_one_to_one(
        metrics, attributes.dropDuplicates(["event_id"]), "event_id"
    ).drop("event_id")


def get_latest_user_per_device(views: DataFrame) -> DataFrame:
    """Return the latest logged-in user across each device's page views."""
    return get_latest_user_per_key(
        views, DEVICE_ID, ["page_view_start", "page_view_id"]
    )


def stitch_users(views: DataFrame) -> DataFrame:
    """Add ``attributed_user_id`` to unstitched page views. Those of devices without a login need no shuffle."""
    candidates, unmatched = sift(
        views, views.dropna(subset=[DEVICE_ID, "user_id"]).select(DEVICE_ID)
    )
    anonymous = unmatched.withColumn(
        ATTRIBUTED_USER_ID, F.coalesce(DEVICE_ID, "user_id")
    )
    stitched = with_attributed_user(
        candidates, get_latest_user_per_device(views)
    ).unionByName(anonymous)
    return stitched.select(*[name for name in COLUMNS if name in stitched.columns])


def _scroll_offset() -> Column:
    return F.greatest("scroll_y", F.lit(0))


def _scroll_depth() -> Column:
    has_valid_heights = (F.col("doc_height") > 0) & (F.col("viewport_height") > 0)
    viewed_fraction = (
        _scroll_offset().cast("long") + F.col("viewport_height")
    ) / F.col("doc_height")
    return F.when(has_valid_heights, F.least(viewed_fraction, F.lit(1.0))).alias(
        "scroll_depth"
    )
