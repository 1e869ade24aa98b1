"""Column profiling: row, null and distinct counts for each column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from tallyloom.functions.clock import format_micros
from tallyloom.functions.columns import null_to_zero, quoted

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% with 16 kB sketches.
SKETCH_PRECISION = 14


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus the minimum and maximum as strings.

    The table is scanned once and unpivoted to one row per cell. Each cell has one field per data type
    in the table, so values are counted and compared in their original type.
    """
    data_types = list(dict.fromkeys(column.dataType for column in df.schema))
    fields = {f"value_{index}": data_type for index, data_type in enumerate(data_types)}

    def build_cell_struct(name: str, column_type: DataType) -> Column:
        values = [
            (
                F.col(quoted(name))
                if data_type == column_type
                else F.lit(None).cast(data_type)
            ).alias(field)
            for field, data_type in fields.items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *values)

    def aggregate_as_string(agg_func) -> Column:
        return F.coalesce(
            *[
                _cast_to_string(agg_func(field), data_type)
                for field, data_type in fields.items()
            ]
        )

    unpivoted_df = df.select(
        F.inline(
            F.array(
                *[
                    build_cell_struct(column.name, column.dataType)
                    for column in df.schema
                ]
            )
        )
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    # Add zero-count placeholders so that every column is reported even if the table is empty.
    column_names = F.explode(F.array(*map(F.lit, df.columns))).alias("column_name")
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        column_names, F.lit(0).alias("count")
    )
    is_null = F.expr(" AND ".join(f"{field} IS NULL" for field in fields))
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
        )
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column. Only sketches are shuffled."""

    def profile_column(name: str) -> Column:
        value = F.col(quoted(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            null_to_zero(F.hll_sketch_estimate(distinct_sketch(value))).alias(
                "approx_distinct"
            ),
        )

    return df.agg(F.array(*map(profile_column, df.columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    return (
        format_micros(value)
        if isinstance(data_type, TimestampNTZType)
        else value.cast("string")
    )
