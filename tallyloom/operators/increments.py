"""Watermark-based change detection for incremental loads."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.functions.clock import truncate_to_date, to_interval, timestamp_literal
from tallyloom.operators.joins import union_all


@dataclass(frozen=True)
class SourceChanges:
    """Changes to a source table since a previous run, based on its arrival timestamp column.

    A run's watermark holds the latest arrival time and daily row counts. The counts detect late-arriving
    rows at or before the watermark, which a plain high-water mark would skip permanently.
    """

    cursor: str
    mark: dict
    since: str | None
    grown_days: list[date]
    lost_rows: bool
    changed: bool

    def rows(
        self, source_df: DataFrame, lookback: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return rows after the previous watermark minus ``lookback``, plus all rows of days with late-arriving data.

        All bounds are literals, which enables file skipping.
        """
        if self.since is None:
            return source_df
        is_recent = F.col(self.cursor) > _timestamp_literal(self.since) - to_interval(
            lookback
        )
        return source_df.filter(is_recent | is_on_days(self.cursor, self.grown_days))


def detect_source_changes(
    cursor_dfs: Mapping[str, DataFrame], properties: Mapping
) -> dict[str, SourceChanges]:
    """Compare single-column DataFrames of arrival times with the watermarks in a table's ``properties``, in one job."""
    watermarks = {
        name: properties.get("marks", {}).get(name, {"latest": None, "days": {}})
        for name in cursor_dfs
    }
    daily_stats_df = union_all(
        cursor_df.toDF("time")
        .groupBy(
            F.lit(name).alias("name"),
            truncate_to_date("time").cast("string").alias("day"),
        )
        .agg(
            F.max("time").cast("string").alias("latest"),
            F.count("*").alias("rows"),
            F.count_if(
                F.col("time") <= _timestamp_literal(watermarks[name]["latest"])
            ).alias("old_rows"),
        )
        for name, cursor_df in cursor_dfs.items()
    )
    daily_stats = daily_stats_df.dropna().collect()
    return {
        name: _compare_with_watermark(
            cursor_df.columns[0],
            watermarks[name],
            [row for row in daily_stats if row.name == name],
        )
        for name, cursor_df in cursor_dfs.items()
    }


def to_watermark_properties(source_changes: Mapping[str, SourceChanges]) -> dict:
    """Build the watermark properties to publish with the data derived from ``source_changes``."""
    return {"marks": {name: changes.mark for name, changes in source_changes.items()}}


def is_on_days(cursor_col: str, days: Collection[date]) -> Column:
    """Check whether ``cursor_col`` falls on one of ``days``, using ranges that allow Parquet predicate pushdown."""
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    if (days[-1] - days[0]).days == len(days) - 1:
        bounds = datetime.combine(days[0], time.min), datetime.combine(
            days[-1], time.max
        )
        return F.col(cursor_col).between(*map(timestamp_literal, bounds))
    return is_on_days(cursor_col, days[: len(days) // 2]) | is_on_days(
        cursor_col, days[len(days) // 2 :]
    )


def filter_since_watermark(
    source: DataFrame,
    target: DataFrame,
    cursor_cols: Sequence[str],
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return the source rows at or after the target's watermark minus ``lookback``.

    A row's timestamp is the first non-null value in ``cursor_cols``. ``in_lookback`` flags the
    rows before the watermark itself. If the target is empty, all source rows are returned.
    """
    watermark = target.agg(F.max(F.coalesce(*cursor_cols)).cast("string")).first()[0]
    if watermark is None:
        return source.withColumn("in_lookback", F.lit(False))
    # Build the predicate column by column, because filtering on a coalesced value prevents file skipping.
    start = _timestamp_literal(watermark) - to_interval(lookback)
    predicate = F.lit(False)
    for name in reversed(cursor_cols):
        predicate = (F.col(name) >= start) | (F.col(name).isNull() & predicate)
    return source.filter(predicate).withColumn(
        "in_lookback", F.coalesce(*cursor_cols) < _timestamp_literal(watermark)
    )


def _compare_with_watermark(
    cursor_col: str, previous_watermark: Mapping, daily_stats: list[Row]
) -> SourceChanges:
    watermark = {
        "latest": max((row.latest for row in daily_stats), default=None),
        "days": {row.day: row.rows for row in daily_stats},
    }
    previous_counts = previous_watermark["days"]
    current_counts = {row.day: row.old_rows for row in daily_stats}
    late_arrival_days = [
        date.fromisoformat(day)
        for day, count in current_counts.items()
        if count > previous_counts.get(day, 0)
    ]
    has_missing_rows = any(
        current_counts.get(day, 0) < count for day, count in previous_counts.items()
    )
    return SourceChanges(
        cursor_col,
        watermark,
        previous_watermark["latest"],
        late_arrival_days,
        has_missing_rows,
        changed=watermark != previous_watermark,
    )


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
