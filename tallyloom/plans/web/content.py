"""Content models: page popularity, engagement and correlation with conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_one_to_one, join_lookup
from tallyloom.plans.identity.stitching import with_attributed_user
from tallyloom.plans.web.events import (
    DEVICE_ID,
    PAGE_COLUMNS,
    PAGE_VIEW,
    TRANSACTION,
    ATTRIBUTED_USER_ID,
    deduplicate_events,
    has_device,
    has_event_name,
)
from tallyloom.plans.web.page_views import get_latest_user_per_device


def page_performance(
    page_views: DataFrame, events: DataFrame, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Compute traffic, engagement and conversion rate per page.

    A page view counts as converted if its device's latest conversion is at or after the view's start.
    ``page_views`` is expected to be unstitched: users and conversions are added in a single join, whose
    partitions can be split when a device ID is skewed.
    """
    last_conversions = (
        events.filter(has_event_name(conversion_event))
        .groupBy(DEVICE_ID)
        .agg(F.max("derived_tstamp").alias("converted_at"))
    )
    device_lookup = join_one_to_one(
        get_latest_user_per_device(page_views), last_conversions, DEVICE_ID, "full"
    )
    return (
        with_attributed_user(page_views, device_lookup, "converted_at")
        .groupBy(*PAGE_COLUMNS)
        .agg(
            F.count("*").alias("page_views"),
            F.count_distinct(ATTRIBUTED_USER_ID).alias("users"),
            F.sum("time_engaged_in_s").alias("time_engaged_in_s"),
            F.count_if("engaged").alias("engaged_page_views"),
            F.count_if("bounced").alias("bounced_page_views"),
            F.avg("scroll_depth").alias("avg_scroll_depth"),
            F.count_if(F.col("converted_at") >= F.col("page_view_start")).alias(
                "converted_page_views"
            ),
        )
        .withColumn(
            "conversion_rate", F.col("converted_page_views") / F.col("page_views")
        )
    )


def conversion_correlation(
    events: DataFrame, conversion_event: str = TRANSACTION
) -> DataFrame:
    """Compute the lift and correlation (phi coefficient) between viewing each page and converting.

    Both metrics are derived from four counts, which avoids a cross join of visitors and pages.
    """
    device_views = events.filter(has_event_name(PAGE_VIEW) & has_device()).select(
        DEVICE_ID, *PAGE_COLUMNS
    )
    converted_devices = (
        events.filter(has_event_name(conversion_event))
        .select(DEVICE_ID, F.lit(True).alias("converted"))
        .distinct()
    )
    page_counts = (
        join_lookup(device_views.distinct(), converted_devices, DEVICE_ID)
        .groupBy(*PAGE_COLUMNS)
        .agg(
            F.count("*").alias("viewers"),
            F.count("converted").alias("converted_viewers"),
        )
    )
    totals = join_lookup(
        device_views.select(DEVICE_ID).distinct(), converted_devices, DEVICE_ID
    ).agg(
        F.struct(
            F.count("*").alias("visitors"), F.count("converted").alias("converted")
        )
    )
    visitors, converted_visitors, viewers, converted_viewers = (
        F.col(name).cast("double")
        for name in ("all.visitors", "all.converted", "viewers", "converted_viewers")
    )
    denominator = F.sqrt(
        viewers
        * (visitors - viewers)
        * converted_visitors
        * (visitors - converted_visitors)
    )
    return (
        page_counts.withColumn("all", totals.scalar())
        .withColumn(
            "lift",
            F.try_divide(converted_viewers * visitors, viewers * converted_visitors),
        )
        .withColumn(
            "correlation",
            F.try_divide(
                converted_viewers * visitors - viewers * converted_visitors, denominator
            ),
        )
        .drop("all")
    )


def popular_pages(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return pages with at least ``min_share`` of all views, using a fixed-size frequent-items sketch.

    Counts may be overestimated by up to ``max_error`` times the total views but are never underestimated,
    so there are no false negatives.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and below the share looked for")
    page_views = deduplicate_events(
        events.filter(has_event_name(PAGE_VIEW)).dropna(subset=PAGE_COLUMNS),
        *PAGE_COLUMNS,
    )
    # The sketch's relative error is at most 3.5 / size, and the share threshold bounds how many pages can qualify.
    max_items_tracked = int(4 / max_error)
    max_pages = int(1 / (min_share - max_error)) + 1
    top_pages = F.call_function(
        "approx_top_k",
        F.to_json(F.array(*PAGE_COLUMNS)),
        F.lit(max_pages),
        F.lit(max(max_items_tracked, max_pages)),
    )
    page = F.from_json("item", "array<string>")
    return (
        page_views.agg(top_pages.alias("top"), F.count("*").alias("total_views"))
        .select(F.inline("top"), "total_views")
        .filter(F.col("count") / F.col("total_views") >= min_share)
        .select(
            *[page[index].alias(name) for index, name in enumerate(PAGE_COLUMNS)],
            F.col("count").alias("approx_views"),
            "total_views",
        )
    )
