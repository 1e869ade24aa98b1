"""Sessionization by inactivity timeout: a gap longer than the timeout starts a new session."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.clock import (
    SECOND,
    count_unit_boundaries,
    to_interval,
    to_bucket_index,
)
from tallyloom.functions.columns import is_true, sum_columns
from tallyloom.operators.ordered import (
    OrderedRows,
    order_within_keys,
    position,
    lag_value,
    running_max,
    running_sum,
)

DEFAULT_TIMEOUT = timedelta(minutes=30)


def number_sessions(
    ordered: OrderedRows, time_col: str, timeout: timedelta
) -> DataFrame:
    """Assign each row to a session. ``time_col`` must be the first sort column of ``ordered``.

    Adds ``session_index``, ``session_start``, ``row_index`` (within the key) and
    ``in_session_index``. All indexes are 1-based.
    """
    is_new_session = ~is_true(
        F.col(time_col) - F.col("_previous_time") <= to_interval(timeout)
    )
    return (
        ordered.extend(_previous_time=lag_value(time_col), row_index=position())
        .extend(
            session_index=running_sum(is_new_session.cast("int")),
            session_start=running_max(F.when(is_new_session, F.col(time_col))),
            _opening_row=running_max(F.when(is_new_session, F.col("row_index"))),
        )
        .rows()
        .withColumn("in_session_index", F.col("row_index") - F.col("_opening_row") + 1)
        .drop("_previous_time", "_opening_row")
    )


def with_gaps(rows: DataFrame, key: str, time_col: str, id_col: str) -> DataFrame:
    """Add ``previous_id`` and ``gap_s``, the whole seconds since the key's previous row.

    Duplicate rows are dropped. Rows with a null key are treated as independent and get nulls in
    both columns.
    """
    keyed_df = (
        order_within_keys(
            rows.filter(F.col(key).isNotNull()),
            [key],
            [time_col, id_col],
            distinct=True,
        )
        .extend(previous_id=lag_value(id_col), _previous_time=lag_value(time_col))
        .rows()
        .withColumn("gap_s", count_unit_boundaries(SECOND, "_previous_time", time_col))
        .drop("_previous_time")
    )
    return keyed_df.unionByName(
        rows.filter(F.col(key).isNull()).distinct(), allowMissingColumns=True
    )


def aggregate_activity_spans(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_width: timedelta,
    **counts: Column
) -> DataFrame:
    """Aggregate rows into one span (``session_start``, ``session_end``, ``counts``) per key and time bucket.

    A timeout of at least ``bucket_width`` never splits a bucket. Each key has at most one span per
    bucket regardless of its row count, and most of the aggregation happens before the shuffle.
    """
    return (
        rows.groupBy(*keys, to_bucket_index(bucket_width, time_col).alias("_bucket"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *[count_expr.alias(name) for name, count_expr in counts.items()],
        )
        .drop("_bucket")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    timeout: timedelta | Column,
    counts: Sequence[str],
) -> DataFrame:
    """Merge spans that overlap or lie within ``timeout`` of each other, summing ``counts``.

    Intended for the output of :func:`aggregate_activity_spans` or of this function, where the row
    count per key is bounded by the length of history. That bound makes a plain window safe from skew.
    """
    max_gap = to_interval(timeout) if isinstance(timeout, timedelta) else timeout
    span_window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~is_true(F.col("session_start") - max_previous_end <= max_gap)
    return (
        spans.withColumn("_opening", F.when(is_new_session, F.col("session_start")))
        .withColumn("session_start", F.max("_opening").over(span_window))
        .groupBy(*keys, "session_start")
        .agg(F.max("session_end").alias("session_end"), *sum_columns(counts))
    )
