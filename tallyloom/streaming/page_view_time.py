"""Incrementally maintain engaged time per page view by joining the event and page context streams."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import bloom_semi_join, sift
from tallyloom.plans.web.page_views import (
    HEARTBEAT_S,
    heartbeat,
    aggregate_page_view_metrics,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table, partition_by_date
from tallyloom.streaming.history import MicroBatchHistory, get_dates_in_windows
from tallyloom.streaming.runner import start

# Maximum difference in arrival time for an event and its context row to match.
MATCH_WINDOW = timedelta(hours=1)


def maintain_page_view_time(
    events: DataFrame,
    context: DataFrame,
    target: str,
    within: timedelta = MATCH_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``<target>/page_view_time`` current. Either side of a match may come first.

    Both streams go into one inbox. Every match that a batch completes lies within ``within`` of
    one of its rows, and a row that made the same match earlier within twice that, so only those
    dates of the inbox are read. Nothing ties a page view's id to a date, so the result table is
    scanned for the touched ones; only their dates are rewritten.
    """
    spark = events.sparkSession
    metrics_table = Table(
        spark, f"{target}/page_view_time", partition_by_date("min_tstamp")
    )

    def upsert_metrics(
        ping_history: MicroBatchHistory,
        matches_df: DataFrame,
        pings_df: DataFrame,
        progress: dict,
    ) -> None:
        if not metrics_table.exists():
            metrics_table.replace(aggregate_page_view_metrics(matches_df), progress)
        elif metrics_table.properties() != progress:
            delta_df = materialize(aggregate_page_view_metrics(matches_df), "new_times")
            existing_df = materialize(
                bloom_semi_join(metrics_table.read(), delta_df.select("page_view_id")),
                "old_times",
            )
            old_pings_df = ping_history.read(
                pings_df.schema, get_dates_in_windows(pings_df, "derived_tstamp")
            )
            updates_df = _merge_metrics(
                existing_df,
                delta_df,
                _find_overlapping_heartbeats(existing_df, old_pings_df, pings_df),
            )
            metrics_table.upsert(
                updates_df, ["page_view_id"], progress, replacing=existing_df
            )

    def join_and_upsert(
        batch_df: DataFrame, join_buffer: MicroBatchHistory, batch_id: int
    ) -> None:
        ping_history = MicroBatchHistory(
            spark, f"{target}/matches", "derived_tstamp", batch_id
        )
        buffered_df = join_buffer.read(
            batch_df.schema,
            get_dates_in_windows(batch_df, "arrived_at", 2 * within, 2 * within),
        )
        candidates_df, _ = sift(buffered_df, batch_df.select("event_id"))
        matches_df = materialize(
            _find_new_matches(batch_df, candidates_df, within), "matches"
        )
        pings_df = matches_df.dropna(subset="heartbeat")
        run_concurrently(
            spark,
            partial(
                upsert_metrics, ping_history, matches_df, pings_df, {"batch": batch_id}
            ),
            partial(ping_history.append, pings_df),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_buffer = MicroBatchHistory(
            spark, f"{target}/inbox", "arrived_at", batch_id
        )
        run_concurrently(
            spark,
            partial(join_and_upsert, batch_df, join_buffer, batch_id),
            partial(join_buffer.append, batch_df),
        )

    event_side_df = events.select(
        "event_id",
        F.col("collector_tstamp").alias("arrived_at"),
        "derived_tstamp",
        heartbeat(),
    )
    context_side_df = context.filter(F.col("page_view_id").isNotNull()).select(
        F.col("root_id").alias("event_id"),
        F.col("root_tstamp").alias("arrived_at"),
        "page_view_id",
    )
    return start(
        event_side_df.unionByName(context_side_df, allowMissingColumns=True),
        process_batch,
        target,
        every,
    )


def _find_new_matches(
    batch_df: DataFrame, buffered_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return one row per matched event and page view, excluding pairs already matched within ``buffered_df``.

    Each row is shuffled once, by event ID. Events with the same ID are treated as duplicates.
    """
    combined_df = batch_df.withColumn("seen", F.lit(False)).unionByName(
        buffered_df.withColumn("seen", F.lit(True))
    )
    is_event = F.col("page_view_id").isNull()
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("arrived_at", "derived_tstamp", "heartbeat", "seen")
    ]
    events = combined_df.filter(is_event).groupBy("event_id").agg(*agg_exprs)
    context_df = combined_df.filter(~is_event).select(
        "event_id",
        "page_view_id",
        F.col("arrived_at").alias("linked_at"),
        F.col("seen").alias("link_seen"),
    )
    return (
        context_df.join(events.hint("merge"), "event_id")
        .filter(F.abs(F.col("linked_at") - F.col("arrived_at")) <= F.lit(within))
        .groupBy("event_id", "page_view_id", "derived_tstamp", "heartbeat")
        .agg(F.max(F.col("seen") & F.col("link_seen")).alias("counted"))
        .filter(~F.col("counted"))
        .drop("event_id", "counted")
    )


def _find_overlapping_heartbeats(
    existing_df: DataFrame, old_pings_df: DataFrame, new_pings_df: DataFrame
) -> DataFrame:
    """Return heartbeat intervals with both an old and a new ping. Only page views in ``existing_df`` can overlap."""
    join_keys = ["page_view_id", "heartbeat"]
    view_ids_df = existing_df.select("page_view_id")
    (old_df, _), (new_df, _) = sift(old_pings_df.select(*join_keys), view_ids_df), sift(
        new_pings_df.select(*join_keys), view_ids_df
    )
    return new_df.distinct().join(old_df.distinct(), join_keys)


def _merge_metrics(
    existing_df: DataFrame, delta_df: DataFrame, overlap_df: DataFrame
) -> DataFrame:
    """Merge ``delta_df`` into the existing page view metrics, subtracting double-counted heartbeats."""
    corrections_df = overlap_df.select(
        "page_view_id", F.lit(-HEARTBEAT_S).alias("time_engaged_in_s")
    )
    return (
        delta_df.unionByName(existing_df)
        .unionByName(corrections_df, allowMissingColumns=True)
        .groupBy("page_view_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("min_tstamp").alias("min_tstamp"),
            F.max("max_tstamp").alias("max_tstamp"),
            F.sum("time_engaged_in_s").alias("time_engaged_in_s"),
        )
    )
