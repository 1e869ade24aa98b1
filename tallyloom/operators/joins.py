"""Joins that handle key skew on the left side.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle. A side that was just aggregated on the join key reuses its partitioning and silently
disables this optimization, leaving a hot key in a single task. The joins here hash on expressions
other than the raw key to force a shuffle on both sides. Two consecutive joins on the same key
still share a shuffle, and require ``forceOptimizeSkewedJoin`` to split skewed partitions.

Only the size-bounded Bloom filter in :func:`sift` is always broadcast. Otherwise Spark chooses a
broadcast join when it finds the right side small enough.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted

# Caps the broadcast Bloom filter at 16 MB of numeric data, regardless of the number of keys.
FILTER_WORDS = 2**20


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join on the shared ``keys``, keeping the key columns of ``rows``.

    ``also`` is an optional additional join condition.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if also is not None:
        conditions.append(also)
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_one_to_one(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large DataFrames that are each unique on ``key``, reusing their upstream shuffles.

    Neither side is broadcast, because Spark greatly underestimates the size of a narrow projection of a wide table.
    """
    return rows.join(other.hint("merge"), key, how)


def join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``key``. Null keys never match.

    To avoid skew, rows with a null key are salted with their first non-key column, usually their ID.
    """
    salt_col = next((name for name in rows.columns if name != key), key)
    salt = F.when(F.col(key).isNull(), F.hash(quoted(salt_col))).otherwise(F.hash(key))
    conditions = [F.col(key) == F.col("_found_key"), salt == F.hash("_found_key")]
    return rows.join(
        lookup_df.withColumnRenamed(key, "_found_key"), conditions, "left"
    ).drop("_found_key")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match on all columns of ``keys``, which should have few or no duplicates."""
    return join_null_safe(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``, the complement of :func:`semi_join`."""
    return join_null_safe(rows, keys, keys.columns, "left_anti")


def sift(
    rows: DataFrame, keys: DataFrame, words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter built from ``keys``.

    ``rows`` is not shuffled. Each key sets two bits in one of ``words`` 64-bit words. There are no false
    negatives, and the false positive rate grows with the number of keys. The key columns must have the
    same types on both sides; nulls compare as equal.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys.columns))})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 12), {words})")
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bloom_filter_df = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    conditions = [
        word_index == F.col("_word"),
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0,
    ]
    return rows.join(bloom_filter_df, conditions, "left_semi"), rows.join(
        bloom_filter_df, conditions, "left_anti"
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter before a selective :func:`semi_join` to avoid shuffling most rows. Reads ``keys`` twice."""
    candidates_df, _ = sift(rows, keys)
    return semi_join(candidates_df, keys)


def refresh_from_dimension(
    rows: DataFrame, dimension_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` with the dimension's current values, or with null if there is no match.

    Dimension rows that share a key must be exact duplicates.
    """
    current_df = dimension_df.select(key, *columns).distinct()
    return join_lookup(rows.drop(*columns), current_df, key).select(*rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
