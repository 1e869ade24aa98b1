"""Run detection (gaps and islands) and trailing window frames over long sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import is_true
from tallyloom.operators.ordered import order_within_keys, lag_value, running_max


def runs(
    df: DataFrame,
    value_col: str,
    order_col: str,
    keys: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``value_col``; a null ends a run.

    ``order_col`` must be unique and non-null within a key. Returns the keys, ``value_col``, ``run_start``,
    ``run_end`` and ``run_length``.
    """
    is_run_start = ~is_true(F.col(value_col) == F.col("_before"))
    return (
        order_within_keys(df.select(*keys, order_col, value_col), keys, [order_col])
        .extend(_before=lag_value(value_col))
        .extend(run_start=running_max(F.when(is_run_start, F.col(order_col))))
        .rows()
        .filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col, "run_start")
        .agg(F.max(order_col).alias("run_end"), F.count("*").alias("run_length"))
        .filter(F.col("run_length") >= min_length)
    )


def find_consecutive_repeats(
    df: DataFrame,
    value_col: str,
    order_col: str,
    min_length: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct non-null values, per key, that appear in at least ``min_length`` consecutive rows."""
    return (
        _with_window_frames(df, value_col, order_col, min_length, keys)
        .filter(
            F.col(value_col).isNotNull()
            & (F.col("_frame") == F.array_repeat(value_col, min_length))
        )
        .select(*keys, value_col)
        .distinct()
    )


def collect_trailing_distinct(
    df: DataFrame, value_col: str, order_col: str, size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``distinct_values`` per row: the sorted distinct non-null values in a trailing window of ``size`` rows."""
    distinct_values = F.sort_array(F.array_except("_frame", F.array(F.lit(None))))
    return _with_window_frames(df, value_col, order_col, size, keys).select(
        *keys, order_col, distinct_values.alias("distinct_values")
    )


def _with_window_frames(
    df: DataFrame, value_col: str, order_col: str, size: int, keys: Sequence[str]
) -> DataFrame:
    ordered = order_within_keys(
        df.select(*keys, order_col, value_col), keys, [order_col]
    )
    return ordered.with_trailing("_frame", value_col, size).rows()
