"""Detect near-duplicate vectors using learned binary codes.

Iterative quantisation (Gong and Lazebnik, CVPR 2011) learns rotations whose sign bits give balanced
codes. The codes are split into substrings, each the key of one hash table (multi-index hashing;
Norouzi, Punjani and Fleet, CVPR 2012). Candidate retrieval shuffles only codes, and finds vectors
that share a bucket with a code within a small Hamming distance. Only those candidates are fetched
and reranked by exact cosine similarity, so no link is ever below the threshold.

Identical vectors are deduplicated first. Links are counted and contracted within bounded tiles and
are never materialized as rows, but an exact count in a large group of distinct near-duplicates
still takes quadratic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import null_to_zero
from tallyloom.llm.arrays import expand_ranges
from tallyloom.llm.groups import find_component_roots, with_component_min
from tallyloom.llm.sampling import draw_sample
from tallyloom.llm.tasks import apply_arrow_udf
from tallyloom.llm.tiles import BLOCK_ROWS, Tile, compare_in_buckets
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import materialize

_ROTATION_BITS, _ROTATION_STEPS = 64, 30
_HAMMING_BITS = 128
_BUCKET_ROWS = 64
_CALIBRATION_PAIRS = 8_192

# Centring on a point with a larger norm would more than double the angle between near-duplicates.
_MAX_CENTRE_NORM = 0.5

_BUCKET_KEYS = ("substring", "table", "label", "dimensions")


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as one substring per hash table and a 128-bit code for Hamming distances."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int
    tables: int
    hamming_radius: int

    @classmethod
    def fit(
        cls, vectors: pa.Array, threshold: float, substring_bits: int, recall: float
    ) -> Quantiser:
        """Add rotations and hash tables until ``recall`` is reached on calibration pairs at exactly ``threshold``."""
        rng = np.random.default_rng(0)
        sample = _to_unit_vectors(vectors, int(np.median(vectors.value_lengths())))
        centre = sample.mean(axis=0)
        centre /= max(1.0, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
        centred = sample - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_ROTATION_BITS:
        ]
        pairs = _make_calibration_pairs(threshold, sample, rng) - centre

        projection = np.empty((len(centre), 0))
        num_tables = 0
        retrieved = np.zeros(_CALIBRATION_PAIRS, bool)
        while retrieved.mean() < recall:
            num_tables += 1
            while projection.shape[1] < max(_HAMMING_BITS, num_tables * substring_bits):
                projection = np.hstack(
                    [
                        projection,
                        principal_axes @ learn_rotation(centred @ principal_axes, rng),
                    ]
                )
                flipped_bits = np.not_equal(*(pairs @ projection > 0))
            retrieved |= ~flipped_bits[
                :, (num_tables - 1) * substring_bits : num_tables * substring_bits
            ].any(axis=1)
        radius = int(flipped_bits[:, :_HAMMING_BITS].sum(axis=1).max())
        return cls(centre, projection, substring_bits, num_tables, radius)

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Return the ``code`` and ``substrings`` of each vector."""
        bits = (
            _to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0
        code = np.ascontiguousarray(np.packbits(bits[:, :_HAMMING_BITS], axis=1)).view(
            np.int64
        )
        table_bits = bits[:, : self.tables * self.substring_bits].reshape(
            len(bits), self.tables, self.substring_bits
        )
        substrings = table_bits @ (1 << np.arange(self.substring_bits))
        return pa.StructArray.from_arrays(
            [_to_list_array(code), _to_list_array(substrings)], ["code", "substrings"]
        )


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn a rotation that moves centred ``points`` close to the vertices of the binary hypercube."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(steps):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1.0, points @ rotation))
        rotation = u @ vt
    return rotation


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    max_sample: int = 4_096,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding`` is at least ``threshold`` in double precision. The index is fitted on at most
    ``max_sample`` vectors but covers the full input. Regardless of table size, it achieves roughly
    ``recall`` for links at exactly the threshold, and higher recall for more similar pairs.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows each get a
    result and are linked to one another. ``component_id`` is the smallest id in the connected
    component, and a row with a null id is kept only if every id in its component is null. Other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall lie between 0 and 1")
    rows = embeddings.select(
        "vec_id", "label", "embedding", _content_key().alias("content")
    )
    deduplicated = (
        rows.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
    )
    numbered = deduplicated.select(
        "*",
        "content.label",
        F.size("embedding").alias("dimensions"),
        F.monotonically_increasing_id().alias("node"),
    )
    nodes = materialize(numbered, "distinct-vectors")
    matches = materialize(
        _search(nodes, threshold, recall, max_sample, block_rows), "vector-links"
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    groups = with_component_min(
        nodes.select("node", "first", "content", "copies"),
        matches.select("node", "root"),
    )
    component_id = F.coalesce("group_first", "vec_id")
    return join_lookup(
        rows.select("vec_id", "content"),
        join_lookup(groups, link_counts, "node"),
        "content",
    ).select(
        "vec_id",
        (null_to_zero("links") + null_to_zero(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _content_key() -> Column:
    """Build a deduplication key from the label and vector hashes; null for rows that cannot be linked."""
    low = F.array_min("embedding")
    high = F.array_max("embedding")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & has_no_nulls
        & (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
    )
    hashes = [
        F.xxhash64(F.lit(seed), "embedding").alias(f"hash_{seed}") for seed in range(2)
    ]
    return F.when(is_valid, F.struct("label", *hashes))


def _search(
    nodes: DataFrame, threshold: float, recall: float, max_sample: int, block_rows: int
) -> DataFrame:
    """Return the number of linked rows (``links``) and a local component ``root`` per ``node`` and tile."""
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    if max_label_count is None:
        return nodes.select(
            "node", F.col("node").alias("root"), F.col("copies").alias("links")
        )
    substring_bits = max(8, math.ceil(math.log2(max_label_count / _BUCKET_ROWS)))
    sample = draw_sample(nodes.select("embedding"), max_sample, "embedding")[
        "embedding"
    ].combine_chunks()
    quantiser = Quantiser.fit(sample, threshold, substring_bits, recall)

    encoded = apply_arrow_udf(
        quantiser.encode, "code array<bigint>, substrings array<bigint>", "embedding"
    )
    index = nodes.withColumn("encoded", encoded).select(
        "node", "label", "dimensions", "encoded.*"
    )
    codes = materialize(index, "vector-codes").withColumn("host", F.lit(True))
    entries = codes.select(
        "*", F.posexplode("substrings").alias("table", "substring")
    ).drop("substrings")
    retrieve = partial(_retrieve_candidates, radius=quantiser.hamming_radius)
    retrieved = compare_in_buckets(
        entries, _BUCKET_KEYS, retrieve, "node bigint, table int", block_rows
    )

    candidate_nodes = retrieved.groupBy("node").agg(
        F.collect_set("table").alias("tables")
    )
    candidate_vectors = candidate_nodes.join(codes, "node").join(
        nodes.select("node", "embedding", "copies"), "node"
    )
    candidates = (
        materialize(candidate_vectors, "vector-candidates")
        .withColumn("table", F.explode("tables"))
        .withColumn("substring", F.get("substrings", "table"))
        .drop("tables")
    )
    rerank = partial(_rerank_candidates, threshold=threshold)
    return compare_in_buckets(
        candidates,
        _BUCKET_KEYS,
        rerank,
        "node bigint, root bigint, links bigint",
        block_rows,
    )


def _retrieve_candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], radius: int
) -> pa.RecordBatch:
    codes = _to_matrix(batch["code"]).view(np.uint64)
    is_candidate = np.zeros(batch.num_rows, bool)
    for tile in tiles:
        distances = sum(
            np.bitwise_count(word[tile.hosts, None] ^ word[tile.guests])
            for word in codes[tile.rows].T
        )
        within_radius = (distances <= radius) & (tile.hosts[:, None] != tile.guests)
        is_candidate[tile.rows.start + tile.hosts] = within_radius.any(axis=1)
    return batch.select(["node", "table"]).filter(is_candidate)


def _rerank_candidates(
    batch: pa.RecordBatch, tiles: Iterator[Tile], threshold: float
) -> pa.RecordBatch:
    nodes, copies, tables = (
        batch[name].to_numpy() for name in ("node", "copies", "table")
    )
    substrings = _to_matrix(batch["substrings"])
    roots = nodes.copy()
    link_counts = np.zeros(batch.num_rows, np.int64)
    for tile in tiles:
        rows, left, right = tile
        vectors = _normalise(_to_matrix(batch["embedding"][rows]))
        adjacency = (vectors[left] @ vectors[right].T >= threshold) & (
            nodes[rows][left, None] < nodes[rows][right]
        )
        # Count a pair that shares several buckets only in the first of them.
        for prev_substrings in substrings[rows, : tables[rows.start]].T:
            adjacency &= prev_substrings[left, None] != prev_substrings[right]
        if adjacency.any():
            link_counts[rows.start + left] += adjacency @ copies[rows][right]
            link_counts[rows.start + right] += copies[rows][left] @ adjacency
            roots[rows] = find_component_roots(nodes[rows], tile, adjacency)
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _make_calibration_pairs(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Pair sampled vectors with copies rotated to similarity ``cosine`` along directions in which the data varies."""
    anchors, sources, targets = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    directions = (
        targets - sources + 0.1 * _normalise(rng.standard_normal(anchors.shape))
    )
    directions = _normalise(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return np.stack(
        [anchors, _normalise(cosine * anchors + math.sqrt(1 - cosine**2) * directions)]
    )


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Resize vectors to ``dimensions`` and L2-normalise them. Shorter ones are zero-padded; longer ones wrap around."""
    lengths = vectors.value_lengths().to_numpy()
    rows, columns = expand_ranges(np.zeros_like(lengths), lengths)
    values = np.bincount(
        rows * dimensions + columns % dimensions,
        vectors.flatten().to_numpy(),
        len(vectors) * dimensions,
    )
    return _normalise(values.reshape(-1, dimensions))


def _normalise(rows: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(
        rows.astype(np.float64), -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]
    )
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
