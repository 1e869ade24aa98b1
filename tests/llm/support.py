"""Test helpers for small corpus tables, synthetic text and brute-force reference implementations."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.tables import SCHEMAS
from tallyloom.sources.local import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "node",
    "row",
    "overlap",
    "identity",
    "words",
    "content",
    "first",
    "position",
    "a.b",
)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus DataFrame from ``rows``, padding omitted trailing columns with nulls."""
    return create_local_df(spark, rows, SCHEMAS[name])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    rng: Random, words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate synthetic text from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [min(component) for component in components]


def run_corpus_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{source_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()
