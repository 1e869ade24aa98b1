"""Read raw tables from a directory or a catalog.

A source is either a directory containing Parquet files or subdirectories named ``<table>.parquet``,
or a catalog schema specified as ``catalog:<schema>`` or ``catalog:<database>.<schema>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def source_path(source_dir: str, table: str) -> str:
    """Return the path of a raw table in a source directory."""
    return f"{source_dir}/{table}.parquet"


def declared_columns(table: str) -> list[str]:
    """Return SQL expressions that cast a catalog table's columns to the raw table's declared schema."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the current contents of a raw table with its declared schema."""
    if not str(source).startswith(CATALOG_PREFIX):
        return spark.read.schema(SCHEMAS[table]).parquet(source_path(source, table))
    qualified_name = f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name).selectExpr(*declared_columns(table))


def stream_source(
    spark: SparkSession, source: str, table: str, **options: str
) -> DataFrame:
    """Stream a raw table with its declared schema. Directory sources are scanned recursively.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` limits the micro-batch size.
    """
    reader = spark.readStream.options(**options)
    if str(source).startswith(CATALOG_PREFIX):
        return reader.table(
            f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        ).selectExpr(*declared_columns(table))
    return (
        reader.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(source_path(source, table))
    )
