"""Tests for the recurrent network's computations and language identification accuracy."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.language import LanguageModel
from tallyloom.llm.queries import document_languages
from tallyloom.llm.recurrent import PADDING, Network
from tallyloom.llm.tables import read_corpus
from tests.llm.support import generate_text, table
from tests.support import plan_of, to_sorted_rows

# Syllables for a second synthetic language.
OTHER_LANGUAGE_TEXT = "zu wäg bex dy fö"


@pytest.fixture
def network():
    return Network(
        *[
            weights.astype(np.float64)
            for weights in Network.untrained(3, 4, np.random.default_rng(0))
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [(0, generate_text(rng, 30), "aa") for _ in range(50)] + [
        (0, generate_text(rng, 30, OTHER_LANGUAGE_TEXT), "bb") for _ in range(50)
    ]
    return LanguageModel.fit(
        table(spark, "documents", [*rows, (1, "123", "cc"), (2, "text", None)]),
        updates=40,
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 5, (7, 4))
    classes = np.array([0, 2, 1, 2])
    windows[4:, 1] = PADDING

    def compute_loss(weights: Network) -> float:
        return -np.log(
            weights.probabilities(windows)[classes, :, np.arange(4)].T[
                windows != PADDING
            ]
        ).mean()

    for name, gradient in network.gradient(windows, classes)._asdict().items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_byte_prediction_is_bidirectional_and_ignores_padding(network):
    def predict_second_byte(*symbols: int) -> np.ndarray:
        return network.probabilities(np.array([symbols]).T)[:, 1, 0]

    assert np.allclose(
        predict_second_byte(1, 2, 3), predict_second_byte(1, 2, 3, PADDING, PADDING)
    )
    assert not np.allclose(predict_second_byte(1, 2, 3), predict_second_byte(9, 2, 3))
    assert not np.allclose(predict_second_byte(1, 2, 3), predict_second_byte(1, 2, 9))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir)
    assert "Exchange" not in plan_of(predictions_df)
    rows = to_sorted_rows(predictions_df)
    labels = dict(
        to_sorted_rows(read_corpus(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1) and 0 <= score <= 1
        for doc_id, held_out, _, score in rows
    )
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        >= 0.97
    )


def test_pooled_probabilities_include_every_byte_of_long_text(model):
    aa_text = generate_text(Random(1), 5_000)
    bb_text = generate_text(Random(2), 15_000, OTHER_LANGUAGE_TEXT)
    [[aa_probability, _]] = model.pooled_probabilities(pa.array([aa_text + bb_text]))
    assert aa_probability == pytest.approx(
        len(aa_text) / len((aa_text + bb_text).encode()), abs=0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    documents_df = table(
        spark, "documents", enumerate([None, "", "12 + 3 😀", "kalomi", "zuwäg", "語"])
    )
    actual = to_sorted_rows(
        documents_df.select("doc_id", model.identify("text").alias("it")).select(
            "doc_id", "it.*"
        )
    )
    assert [row[1:] for row in actual[:3]] == [("und", 0)] * 3
    assert [row[1] for row in actual[3:5]] == list(model.languages) == ["aa", "bb"]
    assert actual[5][1] in model.languages


def test_spans_cover_text_and_split_at_language_boundaries(spark, model):
    aa_text = generate_text(Random(1), 6_000)
    bb_text = generate_text(Random(2), 80, OTHER_LANGUAGE_TEXT)
    texts = [None, "", "12 + 3", "zuwäg", "zuwäg", aa_text + bb_text + aa_text]
    documents_df = table(spark, "documents", enumerate(texts)).coalesce(1)
    spans_by_id = dict(documents_df.select("doc_id", model.spans("text")).collect())
    assert [[span[:3] for span in spans_by_id[doc_id]] for doc_id in range(5)] == [
        [],
        [],
        [],
        [(0, 5, "bb")],
        [(0, 5, "bb")],
    ]

    starts, ends, languages, scores = zip(*spans_by_id[5])
    assert languages == ("aa", "bb", "aa") and all(0.9 < score <= 1 for score in scores)
    assert (*starts, len(texts[5])) == (0, *ends)
    assert starts[1:] == pytest.approx((len(aa_text), len(aa_text + bb_text)), abs=64)
    assert (
        documents_df.filter("text IS NULL").select(model.spans("text")).first()[0] == []
    )


def test_predicts_undetermined_without_training_examples(spark):
    documents_df = table(spark, "documents", [(1, "text")])
    untrained_model = LanguageModel.fit(documents_df)
    assert to_sorted_rows(
        documents_df.select(
            untrained_model.identify("text")["lang"], untrained_model.spans("text")
        )
    ) == [("und", [])]
