"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column


def surrogate_key(*columns: ColumnLike) -> Column:
    """Hash ``columns`` into a surrogate key, returned as a 32-character MD5 hex digest.

    Each value is length-prefixed before hashing, so null is distinct from an empty string and
    a delimiter inside a value cannot be mistaken for a column boundary.
    """
    string_columns = [as_column(column).cast("string") for column in columns]
    parts = [
        F.coalesce(F.concat(F.octet_length(column), F.lit(":"), column), F.lit("-"))
        for column in string_columns
    ]
    return F.md5(F.concat(*parts))
