"""Test near-duplicate vector detection against all-pairs cosine similarity."""

import math

import numpy as np

from tallyloom.llm.embedding_dedup import learn_rotation, find_near_duplicate_vectors
from tests.llm.support import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )


def test_edges_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((900, 64)) + 0.2)
    dense_cluster = rotate_vectors(np.repeat(base[-1:], 700, axis=0), 0.991, rng)
    above_threshold = rotate_vectors(base[:400], 0.9801, rng)
    below_threshold = rotate_vectors(base[400:600], 0.9799, rng)
    duplicates = base[[0] * 50]
    vectors = np.vstack(
        [base, above_threshold, below_threshold, dense_cluster, duplicates]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 97 == 0).astype(int)

    normalized = unit(vectors.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    expected_components = np.array(
        reference_connected_components(len(normalized), zip(*adjacency.nonzero()))
    )

    embeddings_df = table(
        spark, "embeddings", zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    ids, degrees, components, is_kept = map(
        np.array,
        zip(
            *to_sorted_rows(find_near_duplicate_vectors(embeddings_df, block_rows=128))
        ),
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and (
        expected_components[components] == expected_components
    ).all()
    assert degrees.sum() >= 0.99 * adjacency.sum()
    assert (components[900:1300] == expected_components[900:1300]).mean() >= 0.98
    assert (is_kept == (ids == components)).all()


def test_groups_duplicates_and_leaves_invalid_vectors_unmatched(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
        [-math.inf, 1, 0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1, 2, 3], None),
        (31, [1, 2, 3], None),
        (32, [1, 2, 3], 2),
        (33, [1, 2, 3, 0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1, 2, 3], 1),
        (2, [1, 2, 3], 1),
        (1, [1e30, 2e30, 3e30], 1),
        (None, [1e-30, 2e-30, 3e-30], 1),
    ]
    actual = to_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(table(spark, "embeddings", rows))
        )
    )
    assert actual == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        *singletons,
    ]


def test_learned_rotation_balances_bits_and_reduces_quantization_loss():
    points = np.random.default_rng(0).standard_normal((2_000, 16)) * np.linspace(
        0.2, 3, 16
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 30)
    )
    assert np.allclose(learned @ learned.T, np.eye(16))
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()
    assert np.abs((points @ learned > 0).mean(axis=0) - 0.5).max() < 0.05
