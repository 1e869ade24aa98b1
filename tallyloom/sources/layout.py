"""Clustered tables, bucketed by a distribution key and ordered by a sort key."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyloom.functions.columns import null_to_zero, quoted
from tallyloom.sources.tables import Table

BUCKET = "bucket"
DEFAULT_BUCKETS = 8

# Approximate maximum size of a range partition, in uncompressed bytes.
RANGE_BYTES_SETTING = "spark.tallyloom.clusteredRangeBytes"
DEFAULT_RANGE_BYTES = 96 * 2**20

_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def replace_clustered(
    rows: DataFrame,
    path: str,
    distribute_by: str,
    sort_by: str,
    buckets: int = DEFAULT_BUCKETS,
    distinct: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` in hash-bucketed, sorted files and return the stored rows.

    Each bucket is a directory. Data is range-partitioned by bucket and sort key, so a hot key's
    bucket is written by many tasks and can be pruned by the sort key. Rows with a null
    distribution key are spread across all buckets. With ``distinct``, rows are deduplicated
    using the same shuffle.

    The number of range partitions grows with the table to keep their size bounded. ``rows`` is scanned
    up front to estimate its size and range boundaries, so materialize it first if it is expensive to compute.
    """
    for key in (distribute_by, sort_by):
        if key not in rows.columns:
            raise ValueError(
                f"cannot lay a table out by {key!r}, which is not one of its columns"
            )
    if BUCKET in rows.columns:
        raise ValueError(f"the column name {BUCKET!r} is taken by the layout")
    key = F.col(distribute_by)
    bucket = F.when(key.isNull(), _bucket_id(F.col(sort_by), buckets)).otherwise(
        _bucket_id(key, buckets)
    )
    bucketed_df = rows.withColumns({BUCKET: bucket, "_tie": F.xxhash64(*rows.columns)})
    ranged_df = _repartition_by_range(
        bucketed_df, _estimate_size_bytes(rows), BUCKET, sort_by, "_tie"
    )
    sorted_df = (
        (ranged_df.distinct() if distinct else ranged_df)
        .drop("_tie")
        .sortWithinPartitions(BUCKET, sort_by)
    )
    layout = {"distribute_by": distribute_by, "sort_by": sort_by, "buckets": buckets}
    return Table(rows.sparkSession, path, partition_by=BUCKET).replace(
        sorted_df, layout, arranged=True
    )


def read_by_key(table: Table, value: Any) -> DataFrame:
    """Return the rows whose distribution key equals ``value``, scanning only the matching bucket."""
    layout = table.properties()
    key = layout["distribute_by"]
    key_literal = F.lit(value).cast(table.read([]).schema[key].dataType)
    bucket_df = table.spark.range(1).select(
        _bucket_id(key_literal, layout["buckets"]).alias(BUCKET)
    )
    return table.read(table.partitions_of(bucket_df)).filter(F.col(key) == key_literal)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in bytes, for which file size is a poor proxy."""
    varlen_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    lengths = [
        null_to_zero(F.sum(F.octet_length(F.col(name).cast("string"))))
        for name in varlen_cols
    ]
    return sum(
        rows.agg(F.count("*") * len(rows.columns) * _FIELD_BYTES, *lengths).first()
    )


def _repartition_by_range(
    rows: DataFrame, size_bytes: int, *range_cols: str
) -> DataFrame:
    conf = rows.sparkSession.conf
    num_partitions = math.ceil(
        size_bytes / int(conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))
    )
    if num_partitions > int(conf.get("spark.sql.shuffle.partitions")):
        return rows.repartitionByRange(num_partitions, *range_cols)
    # Omit the partition count so that AQE can coalesce small partitions into fewer files.
    return rows.repartitionByRange(*range_cols)


def _bucket_id(value: Column, buckets: int) -> Column:
    return F.pmod(F.hash(value), F.lit(buckets))
