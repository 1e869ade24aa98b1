"""Streaming jobs, each run to completion over a replay of the tables in a source directory."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.clock import HOUR, truncate_to_date
from tallyloom.operators.joins import union_all
from tallyloom.operators.sessions import DEFAULT_TIMEOUT
from tallyloom.plans.onboarding.sources import CHANGE_LOG_TABLE
from tallyloom.plans.web.events import DEVICE_ID
from tallyloom.sources.raw import read_source
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import Table
from tallyloom.streaming import closed_sessions, web
from tallyloom.streaming.interest import maintain_first_interest
from tallyloom.streaming.onboarding import maintain_mart
from tallyloom.streaming.page_view_time import maintain_page_view_time
from tallyloom.streaming.replay import replay

_ALL_COLUMNS = ("*",)


def stream_onboarding_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update the onboarding mart from the application change log."""
    return _run_streaming_job(
        spark,
        source_dir,
        {CHANGE_LOG_TABLE: _ALL_COLUMNS},
        partial(maintain_mart, dimension_dir=source_dir),
        "mart",
    )


def stream_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update the device-to-user identity map from the event stream."""
    return _run_streaming_job(
        spark,
        source_dir,
        _event_source_columns(DEVICE_ID, "user_id"),
        web.maintain_identity_map,
        "identity_map",
    )


def stream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update visitor sessions from the event stream, including late-arriving events."""
    return _run_streaming_job(
        spark,
        source_dir,
        _event_source_columns("event_name", "derived_tstamp", DEVICE_ID),
        web.maintain_sessions,
        "sessions",
    )


def stream_closed_sessions(
    spark: SparkSession,
    source_dir: str,
    timeout: timedelta = DEFAULT_TIMEOUT,
    lateness: timedelta = HOUR,
) -> DataFrame:
    """Append each session once the watermark closes it, and quarantine events outside the allowed time range."""
    target = new_scratch_path(spark, "closed_sessions")
    job = partial(
        closed_sessions.append_closed_sessions,
        target=target,
        timeout=timeout,
        lateness=lateness,
    )
    replay(spark, source_dir, {"web_events": _ALL_COLUMNS}, job, in_order=True)
    return spark.read.schema(closed_sessions.SCHEMA).parquet(
        f"{target}/closed_sessions"
    )


def stream_page_view_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update engaged time per page view from the event and page context streams."""
    columns_by_table = {
        **_event_source_columns("event_name", "derived_tstamp"),
        "web_page_context": _ALL_COLUMNS,
    }
    return _run_streaming_job(
        spark, source_dir, columns_by_table, maintain_page_view_time, "page_view_time"
    )


def stream_channel_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update daily landing and visitor counts per channel from the event stream."""
    columns_by_table = _event_source_columns(
        "event_name", "derived_tstamp", DEVICE_ID, "refr_medium", "marketing_medium"
    )
    return _run_streaming_job(
        spark,
        source_dir,
        columns_by_table,
        web.maintain_channel_traffic,
        "channel_traffic",
    )


def stream_first_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally update the list of interested customers from form submissions and conversations."""
    columns_by_table = {
        "crm_contacts": ("contact_id", "email", "interest_ms"),
        "support_conversations": ("id", "email", "created_at"),
    }
    job = partial(
        maintain_first_interest,
        tags=read_source(spark, source_dir, "conversation_tags"),
    )
    return _run_streaming_job(
        spark, source_dir, columns_by_table, job, "first_interest"
    )


def stream_event_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and load the event stream, then count the stored events by date and validation outcome."""
    target = new_scratch_path(spark, "validated_events")
    replay(
        spark,
        source_dir,
        {"web_events": _ALL_COLUMNS},
        partial(web.load_validated, target=target),
    )
    reader = spark.read.schema(
        f"{web.ARRIVAL_TIME} timestamp_ntz, reason string"
    ).option("recursiveFileLookup", "true")
    return (
        union_all(
            reader.parquet(f"{target}/{name}") for name in ("accepted", "rejected")
        )
        .groupBy(
            truncate_to_date(web.ARRIVAL_TIME).alias("collector_date"),
            F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        )
        .agg(F.count("*").alias("event_count"))
    )


def _event_source_columns(*columns: str) -> dict[str, Sequence[str]]:
    return {"web_events": ("event_id", web.ARRIVAL_TIME, *columns)}


def _run_streaming_job(
    spark: SparkSession,
    source_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
    job: Callable[..., StreamingQuery],
    output_table: str,
) -> DataFrame:
    target = new_scratch_path(spark, output_table)
    replay(spark, source_dir, columns_by_table, partial(job, target=target))
    return Table(spark, f"{target}/{output_table}").read()
