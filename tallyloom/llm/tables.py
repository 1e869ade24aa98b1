"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.raw import source_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the declared columns of a corpus table, keeping the data types stored in its Parquet files."""
    column_names = [column_ddl.split()[0] for column_ddl in SCHEMAS[table].split(",")]
    return spark.read.parquet(source_path(source_dir, table)).select(*column_names)
