"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tiles import Tile
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import materialize


def find_component_roots(
    nodes: np.ndarray, tile: Tile, adjacency: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given a ``tile.hosts`` by ``tile.guests`` adjacency matrix.

    Linking each node to its root preserves connectivity with one edge per node instead of one per pair.
    """
    unique_nodes, ranks = np.unique(nodes, return_inverse=True)
    row_indices, col_indices = adjacency.nonzero()
    left = ranks[tile.hosts[row_indices]]
    right = ranks[tile.guests[col_indices]]
    roots = np.arange(len(unique_nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    return unique_nodes[roots[ranks]]


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_first``, the minimum ``first`` in each node's connected component under ``edges``."""
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node"),
        "group-members",
    )
    min_by_component = members.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    min_by_node = join_lookup(members, min_by_component, "component").select(
        "node", "group_first"
    )
    return join_lookup(nodes, min_by_node, "node").withColumn(
        "group_first", F.coalesce("group_first", "first")
    )
