"""Shares of distinct items per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_conditional_share(
    df: DataFrame, key: str, item_col: str, condition: Column, keep_zero: bool = True
) -> DataFrame:
    """Return each key's distinct item count (``total``), the count of items with a row that satisfies
    ``condition`` (``matching``), and their ratio (``share``). Rows with a null key or item are dropped.

    Aggregating by item first gives both counts from one scan, without duplicating rows.
    """
    shares = (
        df.dropna(subset=[key, item_col])
        .groupBy(key, item_col)
        .agg(F.bool_or(condition).alias("matches"))
        .groupBy(key)
        .agg(F.count("*").alias("total"), F.count_if("matches").alias("matching"))
        .withColumn("share", F.col("matching") / F.col("total"))
    )
    return shares if keep_zero else shares.filter(F.col("matching") > 0)
