"""Web analytics tables maintained incrementally from the event stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.clock import DAY, truncate_to_date
from tallyloom.operators.sessions import (
    DEFAULT_TIMEOUT,
    aggregate_activity_spans,
    merge_spans,
)
from tallyloom.plans.identity.stitching import (
    upsert_identity_map,
    get_identity_map_table,
)
from tallyloom.plans.web.events import (
    DEVICE_ID,
    KNOWN_EVENTS,
    PAGE_VIEW,
    has_device,
    is_landing,
    landing_channel,
    has_event_name,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.layout import DEFAULT_BUCKETS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table, partition_by_date
from tallyloom.streaming.history import MicroBatchHistory, get_dates_in_windows
from tallyloom.streaming.runner import start

ARRIVAL_TIME = "collector_tstamp"

# Sessions are partitioned by start date. The few that last longer than a day go to a dedicated
# partition, so an event can only belong to a long session or to one that started on a nearby date.
_LONG_SESSION_PARTITION = "long"
_SESSION_PARTITION_EXPR = f"if(session_end - session_start > INTERVAL 1 DAY, '{_LONG_SESSION_PARTITION}', string({partition_by_date('session_start')}))"


def maintain_identity_map(
    events: DataFrame,
    target: str,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert device-to-user mappings from the event stream into ``<target>/identity_map``."""
    identity_table = get_identity_map_table(
        events.sparkSession, f"{target}/identity_map", buckets
    )
    logins_df = events.filter(has_device() & F.col("user_id").isNotNull()).select(
        DEVICE_ID, "user_id", ARRIVAL_TIME, "event_id"
    )
    return start(
        logins_df,
        lambda batch_df, _: upsert_identity_map(identity_table, batch_df),
        target,
        every,
    )


def maintain_sessions(
    events: DataFrame,
    target: str,
    timeout: timedelta = DEFAULT_TIMEOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``<target>/sessions``, including open sessions.

    New events are merged with stored sessions from nearby dates, without reprocessing old events. A
    late-arriving event extends an adjacent session, or merges two sessions if it closes the gap between them.
    """
    spark = events.sparkSession
    sessions_table = Table(spark, f"{target}/sessions", _SESSION_PARTITION_EXPR)
    count_exprs = {"event_count": F.count("*"), "page_views": F.count_if("is_view")}
    merge_sessions = partial(
        merge_spans, keys=[DEVICE_ID], timeout=timeout, counts=list(count_exprs)
    )

    def update_sessions(
        batch_df: DataFrame, history: MicroBatchHistory, batch_properties: dict
    ) -> None:
        spans_df = aggregate_activity_spans(
            history.unseen(batch_df, ["event_id"]),
            [DEVICE_ID],
            "derived_tstamp",
            timeout,
            **count_exprs,
        )
        if not sessions_table.exists():
            sessions_table.replace(merge_sessions(spans_df), batch_properties)
        elif sessions_table.properties() != batch_properties:
            partitions = get_dates_in_windows(
                batch_df, "derived_tstamp", before=DAY + timeout, after=timeout
            ) | {_LONG_SESSION_PARTITION}
            sessions_table.replace_partitions(
                partitions,
                merge_sessions(spans_df.unionByName(sessions_table.read(partitions))),
                batch_properties,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = MicroBatchHistory(
            spark, f"{target}/seen_events", ARRIVAL_TIME, batch_id
        )
        ids_df = batch_df.select("event_id", ARRIVAL_TIME)
        run_concurrently(
            spark,
            partial(update_sessions, batch_df, history, {"batch": batch_id}),
            partial(history.append, ids_df),
        )

    activity_df = events.filter(has_device()).select(
        "event_id",
        DEVICE_ID,
        "derived_tstamp",
        ARRIVAL_TIME,
        has_event_name(PAGE_VIEW).alias("is_view"),
    )
    return start(activity_df, process_batch, target, every)


def rejection_reason() -> Column:
    """Return the first validation rule that an event fails, or null if the event is valid."""
    return (
        F.when(~has_event_name(*KNOWN_EVENTS), "unknown_event")
        .when(~has_device(), "no_device")
        .when(F.col("derived_tstamp") > F.col(ARRIVAL_TIME), "clock_ahead")
    )


def load_validated(
    events: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Load deduplicated events into ``<target>/accepted`` or, with a rejection reason, ``<target>/rejected``.

    Both outputs are plain Parquet directories partitioned by arrival date.
    """
    spark = events.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = (
            MicroBatchHistory(spark, f"{target}/{name}", ARRIVAL_TIME, batch_id)
            for name in ("accepted", "rejected")
        )
        run_concurrently(
            spark,
            partial(
                accepted.append_unseen,
                batch_df.filter(F.col("reason").isNull()).drop("reason"),
                ["event_id"],
            ),
            partial(
                rejected.append_unseen,
                batch_df.filter(F.col("reason").isNotNull()),
                ["event_id"],
            ),
        )

    return start(
        events.withColumn("reason", rejection_reason()), process_batch, target, every
    )


def maintain_channel_traffic(
    events: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily landing and visitor counts per channel in ``<target>/channel_traffic``.

    Distinct visitor counts are not additive, so each date in a batch is recomputed from all of its landings.
    """
    spark = events.sparkSession
    traffic_table = Table(
        spark, f"{target}/channel_traffic", "trunc(event_date, 'month')"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing_history = MicroBatchHistory(
            spark, f"{target}/landings", "derived_tstamp", batch_id
        )
        metrics_df = (
            batch_df.unionByName(
                landing_history.read(
                    batch_df.schema, get_dates_in_windows(batch_df, "derived_tstamp")
                )
            )
            .distinct()
            .groupBy("event_date", "channel")
            .agg(
                F.count("*").alias("landings"),
                F.count_distinct(DEVICE_ID).alias("visitors"),
            )
        )
        traffic_table.merge(materialize(metrics_df, "traffic"), _get_latest_metrics)
        landing_history.append(batch_df)

    group_columns = truncate_to_date("derived_tstamp").alias(
        "event_date"
    ), landing_channel().alias("channel")
    landings_df = events.filter(is_landing()).select(
        "event_id", "derived_tstamp", DEVICE_ID, *group_columns
    )
    return start(landings_df, process_batch, target, every)


def _get_latest_metrics(figures: DataFrame) -> DataFrame:
    """Return the latest counts per date and channel. Landings are append-only, so the maximum is the latest."""
    return figures.groupBy("event_date", "channel").agg(
        *[F.max(name).alias(name) for name in ("landings", "visitors")]
    )
