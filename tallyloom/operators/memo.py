"""Memoization of expensive expressions over string columns with frequently repeated values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together these limits cap the broadcast table at 10 MB of string data.
MAX_MEMOIZED_VALUES = 10_000
_MAX_VALUE_BYTES = 1_000


def with_memoized(
    df: DataFrame,
    output_col: str,
    expression: Column,
    of: str,
    remembered: int = MAX_MEMOIZED_VALUES,
) -> DataFrame:
    """Apply a memoized ``withColumn(output_col, expression)``. The expression may only use the string column ``of``.

    Results are precomputed for values that account for at least ``1 / remembered`` of the rows, so the
    lookup table has at most ``remembered`` entries. All other rows evaluate the expression directly, so
    the result is the same regardless of cardinality.
    """
    value_counts_df = (
        df.filter(F.octet_length(of) <= _MAX_VALUE_BYTES)
        .groupBy(F.col(of).alias("_value"))
        .count()
    )
    frequent_values_df = value_counts_df.filter(
        F.col("count") * min(remembered, MAX_MEMOIZED_VALUES)
        >= df.groupBy().count().scalar()
    )
    lookup_df = frequent_values_df.withColumn(of, F.col("_value")).select(
        "_value", expression.alias("_result")
    )
    return (
        df.join(F.broadcast(lookup_df), F.col(of) == F.col("_value"), "left")
        .withColumn(output_col, F.coalesce("_result", expression))
        .drop("_value", "_result")
    )
