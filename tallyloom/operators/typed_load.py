"""Casting of exported string columns to declared types, without failing the load on invalid rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyloom.functions.text import blank_to_null, parse_strict

REJECT_REASON_COLUMN = "first_bad_column"


@dataclass(frozen=True)
class TypedColumn:
    """A string column that must parse as ``data_type``. Blank strings are treated as null."""

    name: str
    data_type: DataType
    required: bool = False
    date_format: str = "yyyy-MM-dd"

    def value(self) -> Column:
        """Return the parsed value, or null if the input is missing or malformed."""
        return parse_strict(blank_to_null(self.name), self.data_type, self.date_format)

    def is_bad(self) -> Column:
        """Return whether the value is malformed, or is missing from a required column."""
        parses_to_null = self.value().isNull()
        return (
            parses_to_null
            if self.required
            else parses_to_null & blank_to_null(self.name).isNotNull()
        )


def cast_columns(raw_df: DataFrame, columns: Sequence[TypedColumn]) -> DataFrame:
    """Cast ``columns`` to their declared types. Missing or malformed values become null."""
    return raw_df.withColumns({column.name: column.value() for column in columns})


def split_valid_and_rejected(
    raw_df: DataFrame, columns: Sequence[TypedColumn]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with typed values, and the rejected rows with raw values and a reject reason."""
    validated_df = raw_df.withColumn(
        REJECT_REASON_COLUMN,
        F.coalesce(*[F.when(column.is_bad(), column.name) for column in columns]),
    )
    valid_df = validated_df.filter(F.col(REJECT_REASON_COLUMN).isNull()).drop(
        REJECT_REASON_COLUMN
    )
    return cast_columns(valid_df, columns), validated_df.filter(
        F.col(REJECT_REASON_COLUMN).isNotNull()
    )
