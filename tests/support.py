"""Test helpers for building small inputs, comparing results and injecting job failures."""

import math
import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tallyloom.sources.files import Folder
from tallyloom.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_raw_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the raw table's declared schema, filling omitted columns with null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def build_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_raw_table(table_name, rows), SCHEMAS[table_name])


def write_sources(source_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet, using an empty table for any missing from ``tables``."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_raw_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{source_dir}/{table_name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last to limit the effect of rounding errors on the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicate counts and ignoring order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual).items() ^ _get_column_types(expected).items()}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected, *actual.column_names)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            f"list<{field.type.value_type}>"
            if pa.types.is_list(field.type)
            else str(field.type)
        )
        for field in table.schema
    }


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan. After an action on ``rows``, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override the Spark session configuration for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def recorded_reads():
    """Record the Parquet paths read inside a ``with`` block."""
    paths, original_read = [], DataFrameReader.parquet

    def record_read(reader: DataFrameReader, *input_paths: str) -> DataFrame:
        paths.extend(input_paths)
        return original_read(reader, *input_paths)

    with patch.object(DataFrameReader, "parquet", record_read):
        yield paths


@contextmanager
def recorded_shuffles(spark: SparkSession):
    """Record shuffle row counts for Parquet writes inside a ``with`` block, with automatic broadcast joins disabled."""
    row_counts = []
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def record_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.collect()
        with stdout_lock:
            stage_row_counts = re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(writer._df)
            )
        row_counts.extend(map(float, stage_row_counts))
        original_write(writer, path)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(DataFrameWriter, "parquet", record_write):
            yield row_counts


class Interrupted(RuntimeError):
    """Raised to simulate a killed job."""


@contextmanager
def killed_before_commit(table_name: str):
    """Make jobs fail after writing the table's data but before committing it."""
    original_publish = Folder.publish_text

    def fail_on_table(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise Interrupted(table_name)
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", fail_on_table):
        yield
