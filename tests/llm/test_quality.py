"""Tests for the quality classifier: held-out accuracy, k-NN voting and edge cases."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.quality import QualityModel, compute_term_weights, vote_weight
from tallyloom.llm.queries import quality_scores
from tallyloom.llm.tables import read_corpus
from tests.llm.support import generate_text, table
from tests.support import plan_of, to_sorted_rows


@pytest.fixture(scope="module")
def model(spark, awkward_corpus):
    return QualityModel.fit(
        *[read_corpus(spark, awkward_corpus, name) for name in ("documents", "labels")],
        50,
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert "Exchange" not in plan_of(scores_df)
    rows = to_sorted_rows(scores_df)
    labels = dict(
        to_sorted_rows(read_corpus(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            crc32(str(doc_id).encode()) % 4 == 2,
            score >= 0.7,
        ) and 0 <= score <= 1
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_blockwise_vote_matches_brute_force_knn(model):
    rng = Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 30)) + " NOW!!" * rng.randint(0, 30)
        for _ in range(300)
    ]
    for text, score in zip(texts, model.vote(pa.array(texts)).to_pylist()):
        vector = compute_term_weights(pa.array([text]))[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest_indices = np.argsort(-similarities)[: model.neighbours]
        expected_score = np.average(
            model.labels[nearest_indices],
            weights=vote_weight(similarities[nearest_indices]),
        )
        assert score == pytest.approx(expected_score, abs=1e-8)


def test_model_caps_examples_and_scores_edge_case_texts(model):
    assert 40 <= len(model.examples) <= 50
    clean_text = generate_text(Random(2), 200)
    # The last text starts out clean, so only its suffix identifies it as spam.
    scores = model.vote(
        pa.array(
            [None, "", clean_text, "\0", " ", clean_text + " BUY!! NOW!!" * 100_000]
        )
    ).to_pylist()
    assert (
        scores[:3] == [0, 0, 1]
        and all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.1
    )


def test_score_is_zero_without_labels(spark):
    documents_df = table(spark, "documents", [(1, "some text")])
    untrained_model = QualityModel.fit(documents_df, table(spark, "labels", []))
    assert to_sorted_rows(documents_df.select(untrained_model.score("text"))) == [(0,)]
