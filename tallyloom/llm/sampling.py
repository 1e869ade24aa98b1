"""Deterministic, size-bounded sampling for model training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike
from tallyloom.operators.joins import join_null_safe

# Oversampling factor and extra rows allowed through the filter to absorb sampling variance.
_MARGIN, _SPARE_ROWS = 1.2, 8


def draw_sample(
    df: DataFrame, max_rows: int, *columns: ColumnLike, stratum: str | None = None
) -> pa.Table:
    """Collect ``columns`` from at most ``max_rows`` distinct rows, roughly balanced across ``stratum`` values.

    Rows are selected and ordered by content hash, so the sample does not depend on partitioning
    or retries, and duplicate rows count once. A filter on the scan passes only slightly more than
    ``max_rows`` rows downstream.
    """
    hashed_df = df.withColumns(
        {
            "_hash": F.xxhash64(*df.columns),
            "_stratum": F.col(stratum) if stratum else F.lit(0),
        }
    )
    counts_df = hashed_df.groupBy("_stratum").agg(
        F.approx_count_distinct("_hash").alias("_rows")
    )
    largest_strata = (
        counts_df.orderBy(F.desc("_rows"), "_stratum").limit(max_rows).toArrow()
    )
    strata_df = F.broadcast(
        df.sparkSession.createDataFrame(largest_strata, counts_df.schema)
    )

    # Estimate each row's rank: the number of rows in its stratum with a smaller hash.
    approx_rank = (F.col("_hash") / 2.0**64 + 0.5) * F.col("_rows")
    candidates_df = (
        join_null_safe(hashed_df, strata_df, ["_stratum"], "inner")
        if stratum
        else hashed_df.withColumn(
            "_rows", F.lit(sum(largest_strata["_rows"].to_pylist()))
        )
    )
    stratum_quota = _MARGIN * max_rows / max(largest_strata.num_rows, 1) + _SPARE_ROWS
    filtered_df = (
        candidates_df.withColumn("_place", approx_rank)
        .filter(F.col("_place") < stratum_quota)
        .distinct()
    )
    sample_df = (
        filtered_df.select("_place", "_hash", *columns)
        .orderBy("_place", "_hash")
        .limit(max_rows)
    )
    return sample_df.toArrow().drop_columns(["_place", "_hash"])
