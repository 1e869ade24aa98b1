"""Attribution by removal effects in a first-order Markov chain of user journeys.

Given the transition matrix Q between channels, the fundamental matrix N = (I - Q)^-1 holds the
expected visits from one channel to another. Removing channel c loses exactly the conversions of
journeys that reach it:

    P(reach c) * P(convert from c) = (visits to c per journey / N[c, c]) * (N r)[c]

where r is each channel's probability of converting on the next step. N is computed once for all
channels. The solution is exact for any number of channels and uses block elimination over matrix
tiles on the executors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import null_to_zero
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordered import lag_value
from tallyloom.plans.attribution.journeys import order_journey_steps
from tallyloom.sources.scratch import materialize

# Average number of channels per tile dimension. A tile of this size takes about 2 MB.
TILE_CHANNELS = 500


def compute_removal_effects(
    steps: DataFrame, tile_channels: int = TILE_CHANNELS
) -> DataFrame:
    """Compute the conversion probability with and without each channel, and the relative drop."""
    transitions = materialize(_count_transitions(steps), "moves")
    num_journeys, num_conversions, num_channels = transitions.agg(
        null_to_zero(F.sum(F.when(F.col("source").isNull(), F.col("count")))),
        null_to_zero(F.sum(F.when(F.col("target").isNull(), F.col("count")))),
        F.count_distinct("target"),
    ).first()

    # Each channel gets a 1-based index (``place``) within a block. Index 0 of block 0 is the conversion state.
    num_blocks = max(1, math.ceil(num_channels / tile_channels))
    channels = (
        transitions.dropna(subset="target")
        .groupBy(F.col("target").alias("channel"))
        .agg(F.sum("count").alias("visits"))
        .withColumn(
            "block", F.pmod(F.xxhash64("channel"), F.lit(num_blocks)).cast("int")
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("block").orderBy("channel"))
        )
    )
    tiles = _build_transition_tiles(transitions, channels)
    for block in range(num_blocks):
        tiles = _add_paths_via_block(
            materialize(tiles, "tiles") if block else tiles, block, num_blocks
        )

    remaining_conversions = F.greatest(
        num_conversions - F.col("visits") * null_to_zero("loss_per_visit"), F.lit(0.0)
    )
    return channels.join(
        _compute_loss_per_visit(tiles), ["block", "place"], "left"
    ).select(
        "channel",
        F.try_divide(F.lit(num_conversions), F.lit(num_journeys)).alias(
            "base_probability"
        ),
        F.try_divide(remaining_conversions, F.lit(num_journeys)).alias(
            "probability_without"
        ),
        (1 - F.try_divide(remaining_conversions, F.lit(num_conversions))).alias(
            "removal_effect"
        ),
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions between steps. A null source is the start state; a null target is a conversion.

    Drop-offs need no rows: they are the channel visits with no outgoing transition.
    """
    return (
        order_journey_steps(steps)
        .extend(source=lag_value("channel"))
        .rows()
        .select("source", F.col("channel").alias("target"))
        .dropna(how="all")
        .groupBy("source", "target")
        .count()
    )


def _build_transition_tiles(transitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the transition matrix as sparse tiles, with one list of ``cells`` per (``block``, ``to_block``)."""
    targets = channels.selectExpr(
        "channel AS target", "block AS to_block", "place AS to_place"
    )
    cell = F.struct(
        "place",
        null_to_zero("to_place").alias("to_place"),
        (F.col("count") / F.col("visits")).alias("p"),
    )
    return (
        join_lookup(
            transitions.join(channels.withColumnRenamed("channel", "source"), "source"),
            targets,
            "target",
        )
        .groupBy("block", null_to_zero("to_block").alias("to_block"))
        .agg(F.collect_list(cell).alias("cells"))
    )


def _add_paths_via_block(
    tiles: DataFrame, pivot_block: int, num_blocks: int
) -> DataFrame:
    """Add the paths through ``pivot_block`` to each tile: ``own + into @ (I - within)^-1 @ out``."""
    all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    in_pivot_row = F.col("block") == pivot_block
    in_pivot_column = F.col("to_block") == pivot_block
    roles = F.array(
        F.lit("own"),
        F.when(in_pivot_column, "into"),
        F.when(in_pivot_row & in_pivot_column, "within"),
        F.when(in_pivot_row, "out"),
    )

    def replicate_across_blocks(block_col: str, *replicated_roles: str) -> Column:
        return F.explode(
            F.when(F.col("role").isin(*replicated_roles), all_blocks).otherwise(
                F.array(block_col)
            )
        )

    def update_tile(operands: pa.Table) -> pa.Table:
        cells_by_role = {
            role.as_py(): cell_list.values.flatten()
            for role, cell_list in zip(operands["role"], operands["cells"])
        }
        tile_size = 1 + max(
            np.max(indices.to_numpy(), initial=0)
            for cell_fields in cells_by_role.values()
            for indices in cell_fields[:2]
        )
        matrices = {
            role: np.zeros((tile_size, tile_size))
            for role in ("own", "into", "within", "out")
        }
        for role, (rows, columns, values) in cells_by_role.items():
            matrices[role][rows.to_numpy(), columns.to_numpy()] = values
        paths_from_pivot = np.linalg.solve(
            np.eye(tile_size) - matrices["within"], matrices["out"]
        )
        updated_tile = matrices["own"] + matrices["into"] @ paths_from_pivot
        rows, columns = (indices.astype(np.int32) for indices in updated_tile.nonzero())
        nonzero_cells = pa.StructArray.from_arrays(
            [rows, columns, updated_tile[rows, columns]], ["place", "to_place", "p"]
        )
        cell_list = pa.ListArray.from_arrays([0, len(nonzero_cells)], nonzero_cells)
        return operands.select(["block", "to_block"])[:1].append_column(
            "cells", cell_list
        )

    return (
        tiles.withColumn("role", F.explode(F.array_compact(roles)))
        .withColumn("block", replicate_across_blocks("block", "within", "out"))
        .withColumn("to_block", replicate_across_blocks("to_block", "within", "into"))
        .groupBy("block", "to_block")
        .applyInArrow(
            update_tile,
            "block int, to_block int, cells array<struct<place: int, to_place: int, p: double>>",
        )
    )


def _compute_loss_per_visit(tiles: DataFrame) -> DataFrame:
    """Compute (N r)[c] / N[c, c] for each channel from the summed probabilities of all paths of length >= 1."""
    is_conversion = F.col("to_place") == 0
    is_diagonal = (F.col("to_block") == F.col("block")) & (
        F.col("to_place") == F.col("place")
    )
    loss = F.sum(F.when(is_conversion, F.col("p"))) / (
        1 + null_to_zero(F.sum(F.when(is_diagonal, F.col("p"))))
    )
    cells = tiles.select("block", "to_block", F.inline("cells")).filter(
        is_conversion | is_diagonal
    )
    return cells.groupBy("block", "place").agg(loss.alias("loss_per_visit"))
