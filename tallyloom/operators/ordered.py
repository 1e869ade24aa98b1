"""Window functions that stay parallel under key skew.

A standard window sorts all rows of a key in one task. Here a hot key is range-partitioned into
slices of consecutive rows. Windows run within each slice, and a small table with one summary per
slice carries state across slice boundaries, such as the preceding row or the running total.

Slice boundaries are estimated, but they only affect load balancing: every row is processed, and
the result is the same for any boundaries. All other keys use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column
from tallyloom.operators.joins import join_null_safe, union_all

# A key is hot if its row count exceeds both this setting and the average rows per shuffle partition.
MIN_HOT_ROWS_SETTING = "spark.tallyloom.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Bounds all data collected or broadcast by this module, regardless of input size.
MAX_SLICES = 65_536

# Slices are hash-partitioned, so they must be small enough for several to share a partition without causing skew.
_SLICES_PER_SHARE = 8
_SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_CUTS = "_cuts"
_WHOLE = "_whole"


@dataclass(frozen=True)
class _OffsetMeasure:
    """A lag (``step`` 1) or lead (``step`` -1) of a value."""

    value: ColumnLike
    step: int

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.value, self.step).over(window)

    def within_slice(self, window: WindowSpec) -> Column:
        # Wrap in a struct to distinguish a null in the adjacent row from having no adjacent row in the slice.
        return F.lag(F.struct(as_column(self.value).alias("value")), self.step).over(
            window
        )

    def summary(self, sort_key: Column) -> Column:
        return (F.max_by if self.step > 0 else F.min_by)(self.value, sort_key)

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return F.lag(summary_col, self.step).over(slices_window)

    def merge(self, local: Column, carry: Column) -> Column:
        return F.when(local.isNull(), carry).otherwise(local["value"])


@dataclass(frozen=True)
class _RunningMeasure:
    """A cumulative aggregate up to the current row, with a function to merge two partial results."""

    value: ColumnLike
    aggregate: Callable[[ColumnLike], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    within_slice = over

    def summary(self, sort_key: Column) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return self.aggregate(summary_col).over(
            slices_window.rowsBetween(Window.unboundedPreceding, -1)
        )


Measure = _OffsetMeasure | _RunningMeasure


def lag_value(value: ColumnLike) -> Measure:
    """Return a measure for ``value`` in the previous row; null in a key's first row."""
    return _OffsetMeasure(value, 1)


def lead_value(value: ColumnLike) -> Measure:
    """Return a measure for ``value`` in the next row; null in a key's last row."""
    return _OffsetMeasure(value, -1)


def running_sum(value: ColumnLike) -> Measure:
    """Return a measure for the running sum of ``value``; null until the first non-null value."""
    return _RunningMeasure(
        value, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
    )


def running_min(value: ColumnLike) -> Measure:
    """Return a measure for the running minimum of ``value``."""
    return _RunningMeasure(value, F.min, F.least)


def running_max(value: ColumnLike) -> Measure:
    """Return a measure for the running maximum of ``value``. For increasing values, this is a forward fill."""
    return _RunningMeasure(value, F.max, F.greatest)


def position() -> Measure:
    """Return a measure for the 1-based row number within each key. Unlike ``row_number``, it is 64-bit."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class _RegularKeyRows:
    """Rows of keys small enough to process in a single task."""

    rows: DataFrame
    window: WindowSpec

    def extend(self, measures: dict[str, Measure]) -> DataFrame:
        return self.rows.withColumns(
            {name: measure.over(self.window) for name, measure in measures.items()}
        )

    def with_trailing(self, name: str, value: ColumnLike, size: int) -> DataFrame:
        return self.rows.withColumn(name, _collect_trailing(value, size, self.window))


@dataclass(frozen=True)
class _HotKeyRows:
    """Rows of hot keys, each tagged with its slice index."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def extend(self, measures: dict[str, Measure]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries_df = self._summarise(
            self.rows,
            {name: measure.summary(sort_key) for name, measure in measures.items()},
        )
        df = self._with_carries(
            {
                name: measure.within_slice(self._window())
                for name, measure in measures.items()
            },
            summaries_df.withColumns(
                {
                    name: measure.carry(name, self._slices())
                    for name, measure in measures.items()
                }
            ),
        )
        merged_exprs = {
            name: measure.merge(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        return df.withColumns(merged_exprs).drop("_carried")

    def with_trailing(self, name: str, value: ColumnLike, size: int) -> DataFrame:
        desc_window = self._window().orderBy(*map(F.desc, self.order))
        tail_df = self.rows.withColumn(
            "_back", F.row_number().over(desc_window)
        ).filter(F.col("_back") < size)
        tail_values = F.sort_array(
            F.collect_list(F.struct("_back", as_column(value).alias("value")))
        )["value"]
        preceding_values = F.flatten(
            F.reverse(F.collect_list(name).over(self._slices().rowsBetween(-size, -1)))
        )
        df = self._with_carries(
            {name: _collect_trailing(value, size, self._window())},
            self._summarise(tail_df, {name: tail_values}).withColumn(
                name, F.slice(preceding_values, 1, size)
            ),
        )
        frame = F.slice(
            F.concat(name, F.coalesce(F.col("_carried")[name], F.array())), 1, size
        )
        return df.withColumn(name, frame).drop("_carried")

    def _window(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _summarise(self, df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        return df.groupBy(_SLICE, *self.keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )

    def _with_carries(
        self, local_exprs: dict[str, Column], carries_df: DataFrame
    ) -> DataFrame:
        """Add the slice-local results, and the matching carry-over values from other slices in ``_carried``."""
        # Safe to broadcast: one row per slice, so at most MAX_SLICES rows.
        broadcast_df = F.broadcast(
            carries_df.select(
                *self.keys, _SLICE, F.struct(*local_exprs).alias("_carried")
            )
        )
        return join_null_safe(
            self.rows.withColumns(local_exprs),
            broadcast_df,
            [*self.keys, _SLICE],
            "left",
        )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Created by :func:`order_within_keys`; all steps share one sort."""

    _parts: list[_RegularKeyRows | _HotKeyRows]

    @property
    def sliced(self) -> bool:
        """Whether any hot key was detected."""
        return any(isinstance(part, _HotKeyRows) for part in self._parts)

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame, including all columns added so far."""
        return union_all(part.rows.drop(_SLICE, _WHOLE) for part in self._parts)

    def extend(self, **measures: Measure) -> OrderedRows:
        """Add one new column per measure. A measure may reference columns added by earlier calls."""
        return OrderedRows(
            [replace(part, rows=part.extend(measures)) for part in self._parts]
        )

    def with_trailing(self, name: str, value: ColumnLike, size: int) -> OrderedRows:
        """Add an array of ``value`` from the current row and the ``size - 1`` preceding rows, latest first.

        Nulls are kept, and the first rows of a key have shorter arrays.
        """
        if size < 1:
            raise ValueError("a frame holds at least one row")
        return OrderedRows(
            [
                replace(part, rows=part.with_trailing(name, value, size))
                for part in self._parts
            ]
        )


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    distinct: bool = False,
) -> OrderedRows:
    """Order ``df`` ascending, nulls first, within each key, or globally if there are no keys.

    Ties in ``order_cols`` are ordered arbitrarily. With ``distinct``, duplicate rows are removed. The input
    is scanned eagerly to detect hot keys, so materialize it first if it is expensive to compute.
    """

    def build_regular_part(regular_df: DataFrame) -> _RegularKeyRows:
        # These keys are not hot even counting duplicates, so deduplication can share the window's shuffle.
        regular_df = (
            regular_df.repartition(*keys).distinct() if distinct else regular_df
        )
        return _RegularKeyRows(
            regular_df, Window.partitionBy(*keys).orderBy(*order_cols)
        )

    hot_key_threshold = _estimate_hot_key_threshold(df, keys)
    if hot_key_threshold is None:
        return OrderedRows([build_regular_part(df)])

    boundaries_df, max_boundary_count = _find_slice_boundaries(
        df, keys, order_cols, hot_key_threshold
    )
    parts, hot_df = [], df
    if keys:
        parts.append(
            build_regular_part(
                join_null_safe(df, F.broadcast(boundaries_df), keys, "left_anti")
            )
        )
        hot_df = join_null_safe(df, F.broadcast(boundaries_df), keys, "left_semi")
    hot_df = _assign_slices(
        hot_df.distinct() if distinct else hot_df,
        keys,
        order_cols,
        boundaries_df,
        max_boundary_count,
    )
    return OrderedRows([*parts, _HotKeyRows(hot_df, keys or [_WHOLE], order_cols)])


def _collect_trailing(value: ColumnLike, size: int, window: WindowSpec) -> Column:
    lagged_values = F.array(
        value, *[F.lag(value, offset).over(window) for offset in range(1, size)]
    )
    return F.slice(lagged_values, 1, F.least(F.row_number().over(window), F.lit(size)))


def _sample_rows(df: DataFrame, rows_per_slice: float) -> tuple[DataFrame, float]:
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    return df.sample(fraction=fraction, seed=0), fraction


def _estimate_hot_key_threshold(df: DataFrame, keys: Sequence[str]) -> float | None:
    """Estimate the maximum rows per key that one task should process, or return None if no key exceeds it."""
    conf = df.sparkSession.conf
    num_partitions = min(
        int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES // _SLICES_PER_SHARE // 2,
    )
    min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    if not keys:
        # Without partition keys, treat the entire input as one hot key regardless of size.
        total_count = df.count()
        return max(min(min_hot_rows, total_count), total_count / num_partitions, 1)

    sample_df, fraction = _sample_rows(
        df.select(*keys), min_hot_rows / _SLICES_PER_SHARE
    )
    total_count, max_key_count = (
        sample_df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if total_count is None:
        return None
    threshold = max(min_hot_rows, total_count / fraction / num_partitions)
    return threshold if max_key_count / fraction > threshold else None


def _find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    hot_key_threshold: float,
) -> tuple[DataFrame, int]:
    """Return each hot key with its sorted slice boundaries, and the maximum number of boundaries per key.

    Boundaries are collected to the driver so that all later stages, including retried tasks, use the same values.
    """
    # Slice size scales with the input, so the sample stays under about half a million rows.
    sample_df, fraction = _sample_rows(
        df.select(*keys, *order_cols), hot_key_threshold / _SLICES_PER_SHARE
    )
    stride = max(1, round(hot_key_threshold / _SLICES_PER_SHARE * fraction))
    boundaries_df = (
        sample_df.groupBy(*keys)
        .agg(
            F.count("*").alias("_sampled"),
            F.sort_array(F.collect_set(F.struct(*order_cols))).alias("_places"),
        )
        .filter(F.col("_sampled") > hot_key_threshold * fraction / 2)
        .select(
            *keys,
            F.filter(
                "_places", lambda _, index: (index > 0) & (index % stride == 0)
            ).alias(_CUTS),
        )
    )
    boundaries_arrow = boundaries_df.toArrow()
    boundary_counts = pc.list_value_length(boundaries_arrow[_CUTS]).to_pylist()
    if sum(boundary_counts) + len(boundary_counts) > MAX_SLICES:
        return _find_slice_boundaries(df, keys, order_cols, hot_key_threshold * 2)
    return df.sparkSession.createDataFrame(boundaries_arrow, boundaries_df.schema), max(
        boundary_counts, default=0
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    boundaries_df: DataFrame,
    max_boundary_count: int,
) -> DataFrame:
    """Add each row's slice index: the number of its key's boundaries that sort at or before the row."""
    if keys:
        df = join_null_safe(df, F.broadcast(boundaries_df), keys, "inner")
    else:
        # Use a constant placeholder key for the entire input.
        df = df.withColumn(_CUTS, boundaries_df.scalar()).withColumn(
            _WHOLE, F.size(_CUTS)
        )
    df = df.withColumns({_SLICE: F.lit(0), "_place": F.struct(*order_cols)})
    # Binary search, unrolled into one projection per step so that it stays in whole-stage codegen.
    for bit in reversed(range(max_boundary_count.bit_length())):
        candidate_slice = F.col(_SLICE) + (1 << bit)
        boundary_reached = F.get(_CUTS, candidate_slice - 1) <= F.col("_place")
        df = df.withColumn(
            _SLICE, F.when(boundary_reached, candidate_slice).otherwise(F.col(_SLICE))
        )
    # The optimizer traces join keys by alias substitution, which would triple the expression size with
    # every search step. A generator acts as an optimization barrier, even if it yields a single row.
    return df.drop(_CUTS, "_place").withColumn(_SLICE, F.explode_outer(F.array(_SLICE)))
