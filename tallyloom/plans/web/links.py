"""The event-to-page-view link table, which lets incremental runs avoid scanning the raw history.

Each link holds an ``event_id``, a ``page_view_id`` from the event's context, a flag for events that
map to multiple page views, and the event's arrival date. The page view id is null until the context
arrives, and the date is null until the event arrives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.clock import truncate_to_date
from tallyloom.functions.columns import is_true
from tallyloom.operators.increments import is_on_days
from tallyloom.operators.joins import bloom_semi_join, sift
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table

ARRIVAL_DATE = "arrived_on"


def build_links(events: DataFrame, context: DataFrame) -> DataFrame:
    """Build links from the full event and context tables."""
    return _aggregate_links(_build_link_records(events, context))


def update_links(
    table: Table, new_events: DataFrame, new_context: DataFrame
) -> DataFrame:
    """Upsert links for the new rows and return the ids of all page views linked to their events.

    This includes page views that lose an event because it now has a second, conflicting page view id.
    """
    new_records = _build_link_records(new_events, new_context)
    old_links = materialize(_lookup_links(table.read(), new_records), "old_links")
    merged_links = materialize(
        _aggregate_links(
            new_records.unionByName(old_links.select(*new_records.columns))
        ),
        "links",
    )
    table.upsert(merged_links, ["event_id"], replacing=old_links)
    return _distinct_page_view_ids(merged_links)


def get_affected_page_views(
    links: DataFrame, new_events: DataFrame, new_context: DataFrame
) -> DataFrame:
    """Return the same ids as :func:`update_links`, for ``links`` that already include the new rows."""
    return _distinct_page_view_ids(
        _lookup_links(links, _build_link_records(new_events, new_context))
    )


def read_linked_tracking(
    links: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the events and unambiguous context for ``links``, scanning only their arrival dates.

    Event rows are wide, so they are prefiltered rather than joined. The result may contain false
    positives, which have no page view in the returned context.
    """
    days = [day for (day,) in links.select(ARRIVAL_DATE).dropna().distinct().collect()]
    candidates, _ = sift(
        events.filter(is_on_days("collector_tstamp", days)), links.select("event_id")
    )
    return candidates, links.filter(~F.col("is_ambiguous")).select(
        F.col("event_id").alias("root_id"), "page_view_id"
    )


def _build_link_records(events: DataFrame, context: DataFrame) -> DataFrame:
    context_records = context.select(
        F.col("root_id").alias("event_id"), "page_view_id"
    ).dropna()
    event_records = events.select(
        "event_id", truncate_to_date("collector_tstamp").alias(ARRIVAL_DATE)
    )
    return context_records.unionByName(event_records, allowMissingColumns=True)


def _lookup_links(links: DataFrame, records: DataFrame) -> DataFrame:
    return bloom_semi_join(
        links, materialize(records.select("event_id").distinct(), "event_ids")
    )


def _distinct_page_view_ids(links: DataFrame) -> DataFrame:
    return materialize(
        links.select("page_view_id").dropna().distinct(), "touched_views"
    )


def _aggregate_links(records: DataFrame) -> DataFrame:
    """Aggregate event and context ``records`` into links in a single shuffle."""
    event_window = Window.partitionBy("event_id")
    min_id = F.min("page_view_id").over(event_window)
    max_id = F.max("page_view_id").over(event_window)
    return records.select(
        "event_id",
        F.max(ARRIVAL_DATE).over(event_window).alias(ARRIVAL_DATE),
        is_true(min_id != max_id).alias("is_ambiguous"),
        F.coalesce("page_view_id", min_id).alias("page_view_id"),
    ).distinct()
