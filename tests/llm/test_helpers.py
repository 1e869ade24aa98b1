"""Tests for Arrow batching, sampling, tiled comparisons and edge contraction."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.groups import find_component_roots
from tallyloom.llm.sampling import draw_sample
from tallyloom.llm.tasks import BATCH_BYTES_SETTING, CHUNK_SIZE, apply_arrow_udf
from tallyloom.llm.tiles import Tile, compare_in_buckets
from tests.llm.support import reference_connected_components
from tests.support import to_sorted_rows, settings


def test_arrow_udf_keeps_oversized_text_intact_and_respects_configured_batch_limit(
    spark,
):
    text_length = 5 * CHUNK_SIZE
    texts_df = spark.range(3).selectExpr(
        f"repeat('x', if(id = 1, {text_length}, 1)) AS text"
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert to_sorted_rows(
        texts_df.select(apply_arrow_udf(pc.binary_length, "int", "text"))
    ) == [(1,), (1,), (text_length,)]
    assert int(spark.conf.get(BATCH_BYTES_SETTING)) < text_length
    with settings(spark, {BATCH_BYTES_SETTING: "100MB"}):
        apply_arrow_udf(pc.binary_length, "int", "text")
        assert spark.conf.get(BATCH_BYTES_SETTING) == "100MB"


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    sample = draw_sample(df, 100, "value")["value"].to_pylist()
    assert len(set(sample)) == len(sample) == 100
    assert draw_sample(df.repartition(3), 100, "value")["value"].to_pylist() == sample


def test_stratified_sample_balances_rare_and_common_strata(spark):
    df = spark.range(9_000).selectExpr("id", "if(id < 200, 'rare', 'common') AS kind")
    assert (
        35
        <= Counter(draw_sample(df, 100, "kind", stratum="kind")["kind"].to_pylist())[
            "rare"
        ]
        <= 65
    )


def test_compares_each_candidate_pair_once_with_bounded_tile_size(spark):
    def emit_pairs(batch, tiles):
        nodes = batch["node"].to_numpy()
        pairs = [
            {"host": left, "guest": right, "size": tile.rows.stop - tile.rows.start}
            for tile in tiles
            for left in nodes[tile.rows][tile.hosts]
            for right in nodes[tile.rows][tile.guests]
            if left != right
        ]
        return pa.RecordBatch.from_pylist(
            pairs, pa.schema(dict.fromkeys(("host", "guest", "size"), pa.int64()))
        )

    members_df = spark.range(300).selectExpr(
        "if(id < 200, -1, id div 4) AS bucket", "id AS node", "id % 3 = 0 AS host"
    )
    actual = compare_in_buckets(
        members_df, ["bucket"], emit_pairs, "host long, guest long, size long", 16
    ).toArrow()
    rows = to_sorted_rows(members_df)
    expected = [
        (a, b)
        for bucket, a, is_host in rows
        for other_bucket, b, _ in rows
        if is_host and bucket == other_bucket and a != b
    ]
    assert to_sorted_rows(actual, "host", "guest") == sorted(expected)
    assert max(actual["size"].to_pylist()) <= 64


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_edge_contraction_preserves_connected_components(edges):
    adjacency = np.zeros((20, 20), bool)
    for edge in edges:
        adjacency[edge] = True
    nodes = np.arange(20)
    assert find_component_roots(
        nodes, Tile(slice(0, 20), nodes, nodes), adjacency
    ).tolist() == reference_connected_components(20, edges)
