"""String matching, normalization and strict parsing."""

import operator
import re
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

from tallyloom.functions.columns import ColumnLike, as_column, is_true


def contains_any(text: ColumnLike, substrings: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of the literal ``substrings``, or false if it is null.

    A search term that contains another search term is redundant and is skipped.
    """
    text = as_column(text)
    unique_terms = list(dict.fromkeys(substrings))
    search_terms = [
        term
        for term in unique_terms
        if not any(other != term and other in term for other in unique_terms)
    ]
    return is_true(reduce(operator.or_, map(text.contains, search_terms), F.lit(False)))


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_ascii(text: ColumnLike) -> Column:
    """Trim spaces from ``text`` and lowercase only its ASCII letters."""
    return lower_ascii(F.trim(text))


def blank_to_null(text: ColumnLike) -> Column:
    """Trim spaces from ``text``, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_strict(text: Column, data_type: DataType, date_format: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it matches the expected format exactly.

    Integers must be ASCII digits with an optional leading sign. Dates must be valid, in year 1 or
    later, with one digit per pattern letter in ``date_format``. Other types use ``try_cast``.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        if sorted(re.findall("y+|M+|d+|[A-Za-z]", date_format)) != ["MM", "dd", "yyyy"]:
            raise ValueError(
                f"a date format consists of yyyy, MM, dd and separators, not {date_format!r}"
            )
        date_regex = re.sub(
            "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
        )
        return F.when(
            text.rlike(rf"\A{date_regex}\z"), F.try_to_date(text, date_format)
        )
    return text.try_cast(data_type)
