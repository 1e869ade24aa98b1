"""Connected components by iterative graph contraction.

Each iteration maps every node to the lowest-ranked node in the closed neighbourhood of its
lowest-ranked neighbour, then merges nodes with the same target. Ranks are rehashed in each
iteration, so the graph shrinks by a constant factor regardless of topology, and a path of n edges
takes about log n iterations (Boegeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Mapping through a neighbour lets a star subgraph contract in a single iteration.

Neighbours are only aggregated, never collected or paired, so high-degree nodes are not a bottleneck.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node in a two-column edge list.

    Each component is identified by one of its nodes, chosen deterministically for a given set of edges.
    """
    edges_df = _normalize_edges(edges_df.toDF("a", "b"))
    contraction_maps = []
    for seed in count():
        mapping_df = materialize(_build_contraction_map(edges_df, seed), "moves")
        contraction_maps.append(mapping_df)
        edges_df = _normalize_edges(
            _remap_nodes(_remap_nodes(edges_df, "a", mapping_df), "b", mapping_df)
        )
        if edges_df.isEmpty():
            break

    # Compose the mappings in reverse, starting from the smallest graph, to minimize the size of each join.
    components_df = contraction_maps.pop()
    while contraction_maps:
        components_df = _remap_nodes(contraction_maps.pop(), "target", components_df)
    return components_df.select("node", F.col("target").alias("component"))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def _build_contraction_map(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_neighbour_df = (
        edges_df.union(edges_df.select("b", "a"))
        .groupBy(F.col("a").alias("node"))
        .agg(F.min(rank_node("b")).alias("neighbour"))
    )
    first_hop_df = min_neighbour_df.select(
        "node", F.col("neighbour.node").alias("target")
    )
    second_hop_df = min_neighbour_df.select(
        "node", F.least("neighbour", rank_node("node"))["node"].alias("target")
    )
    return _remap_nodes(first_hop_df, "target", second_hop_df)


def _remap_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their mapped targets, leaving unmapped nodes unchanged."""
    joined_df = join_lookup(
        df,
        mapping_df.select(
            F.col("node").alias(node_col), F.col("target").alias("_moved")
        ),
        node_col,
    )
    return joined_df.withColumn(node_col, F.coalesce("_moved", node_col)).drop("_moved")
