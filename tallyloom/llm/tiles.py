"""Pairwise comparison within buckets of any size, without materializing a row per pair.

Every bucket member is a candidate ("guest"), and some are also queries ("hosts"); each query is
compared with each candidate. In a skewed bucket, queries and candidates are hashed into blocks, and
each pair of blocks forms a bounded-size tile that any task can process. Skew is estimated from a
sample, which only affects load balancing: each query-candidate pair occurs in exactly one tile.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.tasks import map_batches
from tallyloom.operators.joins import join_null_safe
from tallyloom.sources.scratch import materialize

BLOCK_ROWS = 1_024

_SAMPLES_PER_BLOCK = 16
_HOST, _GUEST = 1, 2


class Tile(NamedTuple):
    """A slice of batch ``rows``, with slice-relative indices of its queries (``hosts``) and candidates (``guests``)."""

    rows: slice
    hosts: np.ndarray
    guests: np.ndarray


TileComparator = Callable[[pa.RecordBatch, Iterator[Tile]], pa.RecordBatch]


def compare_in_buckets(
    members_df: DataFrame,
    keys: Sequence[str],
    compare: TileComparator,
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles and return its output.

    ``members_df`` must contain the non-null bucket ``keys``, a ``node`` that is unique within the
    bucket, a boolean ``host`` marking queries, and any columns ``compare`` needs. It is scanned twice.
    """
    tile_keys = [*keys, "_tile"]
    tiled_df = (
        _assign_tiles(members_df, keys, block_rows)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    return map_batches(
        tiled_df, partial(_compare_batches, compare=compare, keys=tile_keys), schema
    )


def _assign_tiles(df: DataFrame, keys: Sequence[str], block_rows: int) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
    grid_sizes_df = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.greatest(
                F.ceil(F.count_if("host") / fraction / block_rows), F.lit(1)
            ).alias("_height"),
            F.ceil(F.count("*") / fraction / block_rows).alias("_width"),
        )
    )
    skewed_buckets_df = materialize(
        grid_sizes_df.filter(F.col("_width") > 1), "crowded-buckets"
    )

    # A bucket's tiles form a grid. Replicate each candidate across one column and each query across one row.
    height = F.coalesce("_height", F.lit(1))
    width = F.coalesce("_width", F.lit(1))
    node_row = F.pmod(F.xxhash64("node"), height)
    node_column = F.pmod(F.xxhash64("node"), width)
    num_replicas = height + F.when(F.col("host"), width - 1).otherwise(0)
    replica_index = F.col("_step")
    is_candidate = replica_index < height
    row = F.when(is_candidate, replica_index).otherwise(node_row)
    column = F.when(is_candidate, node_column).otherwise(
        F.pmod(node_column + replica_index - height + 1, width)
    )
    role = (
        is_candidate.cast("int") * _GUEST
        + (F.col("host") & (row == node_row)).cast("int") * _HOST
    )
    return (
        join_null_safe(df, skewed_buckets_df, keys, "left")
        .withColumn("_step", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select(
            *df.drop("host").columns,
            (row * width + column).alias("_tile"),
            role.cast("byte").alias("_role"),
        )
    )


def _compare_batches(
    batches: Iterator[pa.RecordBatch], compare: TileComparator, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending_tile = None
    for batch in batches:
        if pending_tile is not None:
            batch = pa.concat_batches([pending_tile, batch])
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        tile_starts = np.concatenate(
            [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1]
        )
        yield compare(batch, _iter_tiles(batch, tile_starts))
        pending_tile = batch.slice(tile_starts[-1])
    if pending_tile is not None:
        yield compare(
            pending_tile,
            _iter_tiles(pending_tile, np.array([0, pending_tile.num_rows])),
        )


def _iter_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Tile]:
    """Yield the tiles between consecutive ``offsets`` that have multiple rows and at least one query."""
    roles = batch["_role"].to_numpy()
    is_query = (roles & _HOST) > 0
    is_candidate = (roles & _GUEST) > 0
    is_comparable = (np.diff(offsets) > 1) & (
        np.diff(lengths_to_offsets(is_query)[offsets]) > 0
    )
    for rows in map(
        slice, offsets[:-1][is_comparable].tolist(), offsets[1:][is_comparable].tolist()
    ):
        yield Tile(rows, is_query[rows].nonzero()[0], is_candidate[rows].nonzero()[0])
