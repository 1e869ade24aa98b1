"""Time spine generation and interval-to-calendar range joins."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.clock import (
    DAY,
    MICROSECOND,
    to_interval,
    to_bucket_index,
    from_bucket_index,
)
from tallyloom.functions.columns import ColumnLike, as_column
from tallyloom.operators.joins import anti_join, join_null_safe

_SPINE_CHUNK_SIZE = 10_000


def build_time_spine(
    bounds_df: DataFrame, unit: timedelta, start: ColumnLike, end: ColumnLike, name: str
) -> DataFrame:
    """Return one row per ``unit``, from the bucket containing ``start`` up to ``end`` (exclusive).

    Both bounds are columns of ``bounds_df``, usually a one-row aggregate. Null or reversed bounds produce
    no rows. The spine is expanded in chunks, so its length is not limited by the maximum array size.
    """
    first, last = F.col("first"), F.col("last")
    bucket_bounds_df = bounds_df.select(
        to_bucket_index(unit, start).alias("first"),
        to_bucket_index(unit, as_column(end) - to_interval(MICROSECOND)).alias("last"),
    )
    chunks_df = bucket_bounds_df.select(
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.lit(_SPINE_CHUNK_SIZE)))
        ).alias("first"),
        last,
    )
    spine_df = chunks_df.select(
        F.explode(
            F.sequence(first, F.least(first + _SPINE_CHUNK_SIZE - 1, last))
        ).alias(name)
    )
    return spine_df.select(from_bucket_index(unit, name).alias(name))


def join_calendar(
    intervals_df: DataFrame,
    start: str,
    end: str,
    calendar_df: DataFrame,
    time_col: str,
    bucket: timedelta = DAY,
) -> DataFrame:
    """Left-join each interval to the calendar rows with ``time_col`` between ``start`` and ``end``, inclusive.

    The join key is a time bucket, so an interval is only compared with calendar rows in the buckets
    it overlaps. This works for any calendar, such as one that excludes holidays. To count regular
    working time without a join, use :class:`~tallyloom.functions.business_time.WorkingHours`.
    """
    buckets = F.when(
        F.col(start) <= F.col(end),
        F.sequence(to_bucket_index(bucket, start), to_bucket_index(bucket, end)),
    )
    matched_df = join_null_safe(
        intervals_df.withColumn("_bucket", F.explode(buckets)),
        calendar_df.withColumn("_bucket", to_bucket_index(bucket, time_col)),
        ["_bucket"],
        "inner",
        also=F.col(time_col).between(F.col(start), F.col(end)),
    ).drop("_bucket")
    unmatched_df = anti_join(intervals_df, matched_df.select(start, end).distinct())
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
