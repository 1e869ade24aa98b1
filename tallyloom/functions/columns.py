"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def div(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` would use floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(value: ColumnLike) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in column_names]


def last_non_null(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Return an aggregate that selects the last non-null ``value``, ordered by ``order_by``."""
    value = as_column(value)
    return F.max_by(value, F.when(value.isNotNull(), as_column(order_by)))
