"""Column naming conventions."""

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

# Tracker abbreviations and the prefixes that replace them.
PREFIXES = {"ti_": "item_", "tr_": "txn_"}

# Words that end in "id" but are not identifiers.
ID_SUFFIX_EXCEPTIONS = ("paid",)


def standardize_name(
    name: str,
    prefixes: Mapping[str, str] = PREFIXES,
    exceptions: Collection[str] = ID_SUFFIX_EXCEPTIONS,
) -> str:
    """Expand an abbreviated prefix and normalize a trailing ``id`` to ``_id``."""
    for prefix, replacement in prefixes.items():
        if name.startswith(prefix):
            name = replacement + name.removeprefix(prefix)
            break
    last_word = name.rpartition("_")[2]
    if last_word.endswith("id") and last_word != "id" and last_word not in exceptions:
        name = name.removesuffix("id") + "_id"
    return name


def standardize_column_names(
    df: DataFrame,
    prefixes: Mapping[str, str] = PREFIXES,
    exceptions: Collection[str] = ID_SUFFIX_EXCEPTIONS,
) -> DataFrame:
    """Rename all columns with :func:`standardize_name`, raising ``ValueError`` if any names collide."""
    names = [standardize_name(name, prefixes, exceptions) for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"renaming would give several columns the names {duplicate_names}"
        )
    return df.toDF(*names)
