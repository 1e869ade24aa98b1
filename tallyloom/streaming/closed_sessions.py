"""Sessions for append-only consumers. Each session is emitted once, when the watermark closes it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.clock import HOUR, MICROSECOND, to_interval, to_bucket_index
from tallyloom.operators.sessions import DEFAULT_TIMEOUT
from tallyloom.plans.web.events import DEVICE_ID, PAGE_VIEW, has_device, has_event_name
from tallyloom.streaming.history import MicroBatchHistory
from tallyloom.streaming.runner import checkpointed_writer, start
from tallyloom.streaming.web import ARRIVAL_TIME

SCHEMA = f"{DEVICE_ID} string, session_start timestamp_ntz, session_end timestamp_ntz, event_count long, page_views long"


def append_closed_sessions(
    events: DataFrame,
    target: str,
    timeout: timedelta = DEFAULT_TIMEOUT,
    lateness: timedelta = HOUR,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append closed sessions to ``<target>/closed_sessions``. Events must be delivered in arrival order.

    Events whose event time differs from their arrival time by ``lateness`` or more are quarantined in
    ``<target>/set_aside`` with a reason. The watermark trails the latest accepted event by twice
    ``lateness``, so no accepted event can fall behind it. Spark advances the watermark in whole
    milliseconds. State is limited to open sessions and recent event IDs.
    """
    spark = events.sparkSession
    delay = F.col(ARRIVAL_TIME) - F.col("derived_tstamp")
    reason = F.when(delay >= to_interval(lateness), "late").when(
        -delay >= to_interval(lateness), "clock_ahead"
    )
    classified_df = events.filter(has_device()).withColumn("reason", reason)

    # Count from year 1, because the watermark starts at 0 and requires an instant, not a wall-clock time.
    event_time = F.timestamp_micros(to_bucket_index(MICROSECOND, "derived_tstamp"))
    sessions_df = (
        classified_df.filter(F.col("reason").isNull())
        .select(
            "event_id",
            DEVICE_ID,
            "derived_tstamp",
            has_event_name(PAGE_VIEW).alias("is_view"),
            event_time.alias("clock"),
        )
        .withWatermark("clock", f"{2 * lateness // MICROSECOND} microseconds")
        .dropDuplicates(["event_id", "clock"])
        .groupBy(
            DEVICE_ID,
            F.session_window("clock", f"{timeout // MICROSECOND} microseconds"),
        )
        .agg(
            F.min("derived_tstamp").alias("session_start"),
            F.max("derived_tstamp").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if("is_view").alias("page_views"),
        )
        .drop("session_window")
    )
    # Merge sessions locally before the shuffle to reduce skew from hot devices. Results are unaffected.
    spark.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true"
    )
    sessions_query = checkpointed_writer(
        sessions_df, f"{target}/session_progress", every
    ).start(f"{target}/closed_sessions", "parquet")

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        MicroBatchHistory(
            spark, f"{target}/set_aside", ARRIVAL_TIME, batch_id
        ).append_unseen(batch_df, ["event_id"])

    return [
        sessions_query,
        start(
            classified_df.filter(F.col("reason").isNotNull()),
            quarantine_batch,
            target,
            every,
        ),
    ]
