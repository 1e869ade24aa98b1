"""Exact per-group distribution statistics, computed from histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_null_safe
from tallyloom.operators.ordered import order_within_keys, running_sum
from tallyloom.sources.scratch import materialize


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank ``percentiles`` (0-100) of the non-null values in each group.

    Also returns ``row_count`` and ``value_count``, the number of non-null values.
    """
    histogram_df = _compute_cumulative_sums(
        df, keys, value_col, {"rows": F.count("*"), "values": F.count(value_col)}
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("values_so_far") * 100 >= F.col("values_total") * percentile,
                F.col(value_col),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return histogram_df.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("values").alias("value_count"),
        *percentile_exprs,
    )


def find_best_split(
    df: DataFrame, keys: Sequence[str], value_col: str, score: Column
) -> DataFrame:
    """Find the best 2-means split of ``score``, an increasing function of ``value_col``, by exhaustive search.

    For each group with at least two distinct values, returns ``threshold`` (the maximum value in the lower
    cluster), ``rows_below`` (the row count at or below it) and ``rows_total``. Null values are excluded.
    """
    measures = {"rows": F.count("*"), "score": F.count("*") * score}
    splits_df = _compute_cumulative_sums(
        df.filter(F.col(value_col).isNotNull()), keys, value_col, measures
    )
    lower_count = F.col("rows_so_far")
    upper_count = F.col("rows_total") - F.col("rows_so_far")
    mean_diff = (
        F.col("score_so_far") / lower_count
        - (F.col("score_total") - F.col("score_so_far")) / upper_count
    )
    # Maximizing between-cluster variance is equivalent to minimizing within-cluster variance.
    separation = mean_diff * mean_diff * lower_count * upper_count
    candidate = F.struct(
        separation,
        F.col(value_col).alias("threshold"),
        lower_count.alias("rows_below"),
        "rows_total",
    )
    return (
        splits_df.filter(upper_count > 0)
        .groupBy(*keys)
        .agg(F.max(candidate).alias("best"))
        .select(*keys, "best.threshold", "best.rows_below", "best.rows_total")
    )


def _compute_cumulative_sums(
    df: DataFrame, keys: Sequence[str], value_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute each measure per group and value, with running sum ``<name>_so_far`` and group total ``<name>_total``."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    histogram_df = materialize(
        df.groupBy(*keys, value_col).agg(*aggregates), "histogram"
    )
    cumulative = order_within_keys(histogram_df, keys, [value_col]).extend(
        **{f"{name}_so_far": running_sum(name) for name in measures}
    )
    totals_df = histogram_df.groupBy(*keys).agg(
        *[F.sum(name).alias(f"{name}_total") for name in measures]
    )
    return join_null_safe(cumulative.rows(), totals_df, keys, "inner")
