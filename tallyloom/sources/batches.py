"""Read batches for validation from files, catalog tables and SQL queries."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import quoted

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Use RFC 4180 quoting, and preserve whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

EXPORT_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}


def read_file_batch(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: str
) -> DataFrame:
    """Read files in any Spark-supported format with an explicit schema and reader options."""
    return spark.read.format(file_format).schema(schema).options(**options).load(path)


def read_catalog_batch(
    spark: SparkSession,
    table: str | None = None,
    schema: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Read a catalog table, optionally qualified by schema, or run a SQL query."""
    if (table is None) == (query is None) or (schema and not table):
        raise ValueError("give either a table, with or without a schema, or a query")
    if query is not None:
        return spark.sql(query)
    return spark.table(".".join(quoted(part) for part in (schema, table) if part))


def write_export(rows: DataFrame, path: str, file_format: str) -> None:
    """Write ``rows`` to a new directory so that they round-trip losslessly through :func:`read_export`."""
    rows.write.format(file_format).options(**EXPORT_OPTIONS[file_format]).save(path)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_export`, distinguishing nulls from empty strings."""
    options = EXPORT_OPTIONS[file_format]
    if file_format == "csv":
        # An empty field is always read as null. Setting nullValue to a unique sentinel
        # stops the reader from also parsing a quoted empty string as null.
        options = options | {"nullValue": uuid4().hex}
    return read_file_batch(spark, path, file_format, schema, **options)


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, numbered in ``row_position``, without a full sort."""
    columns = [*order_by, *[name for name in df.columns if name not in order_by]]
    head_df = (
        df.orderBy(*columns)
        .limit(num_rows)
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("rows"))
    )
    return head_df.select(F.posexplode("rows").alias("index", "row")).select(
        (F.col("index") + 1).alias("row_position"),
        *[F.col("row")[name].alias(name) for name in df.columns]
    )
