"""Text quality scoring with a weighted k-nearest-neighbours classifier.

Each text is represented as a bag of hashed terms: byte bigrams, words, word shapes and the
recurrence distances of word bigrams. A truncated SVD of the labelled texts' term matrix defines a
latent semantic space. The labelled vectors are broadcast, each document's exact cosine similarity
to all of them is computed in blocks, and its nearest neighbours cast similarity-weighted votes.
Scoring scans the corpus once and needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.arrays import WordBatch, split_words, texts_to_bytes
from tallyloom.llm.sampling import draw_sample
from tallyloom.llm.tasks import apply_arrow_udf

_PAIR_TERMS = 751
_WORD_TERMS = 512
_SHAPE_TERMS = 6**3 * 3
_RECURRENCE_TERMS = 16
_NUM_TERMS = _PAIR_TERMS + _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS

_BLOCK_ROWS = 256
_WHITE_SPACE = string.whitespace.encode()

# Byte classes for word shape features. All remaining bytes form a sixth class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    bytes(range(128, 256)),
)
_BYTE_KIND_LOOKUP = np.array(
    [
        next((i for i, byte_class in enumerate(_BYTE_KINDS) if byte in byte_class), 5)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, with the labelled ``examples`` as unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 4_096,
        dimensions: int = 48,
        neighbours: int = 9,
    ) -> QualityModel:
        """Fit on the ``text`` of at most ``max_examples`` documents with a ``quality`` label of 0 or 1.

        The tables are joined on ``doc_id``. Null ids, null labels and empty texts are ignored, duplicates
        count once, and a text with conflicting labels gives one example per label. Scoring broadcasts
        only the model, which holds about ``(max_examples + 2,000) * dimensions`` values.
        """
        labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        labels_df = labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
        sampled_df = documents.sparkSession.createDataFrame(
            draw_sample(labels_df, max_examples, *labels_df.columns), labels_df.schema
        )
        train_df = (
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_df), "doc_id")
            .filter(F.col("text") != "")
        )
        packed_terms = apply_arrow_udf(_pack_term_weights, "binary", "text").alias(
            "terms"
        )
        sample = draw_sample(
            train_df.select("text", "quality"), max_examples, packed_terms, "quality"
        )

        tf = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float16).reshape(
            -1, _NUM_TERMS
        )
        idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0))).astype(
            np.float32
        )
        tfidf = _normalise(tf * idf)
        components = _compute_top_singular_vectors(tfidf, dimensions)
        sample_labels = sample["quality"].to_numpy().astype(np.float64)
        return cls(
            idf[:, None] * components,
            _normalise(tfidf @ components),
            sample_labels,
            neighbours,
        )

    def score(self, text: ColumnLike) -> Column:
        """Score the full ``text`` from 0 to 1 as the weighted fraction of its neighbours with label 1.

        The score is 0 when no example is similar: for null or empty text, or if the model has no examples.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_arrow_udf(
            lambda texts: broadcast_model.value.vote(texts), "double", text
        )

    def vote(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for an Arrow array of texts."""
        # Use double precision so that a text's neighbours do not depend on the other rows in the batch.
        vectors = _normalise(
            compute_term_weights(texts) @ self.projection.astype(np.float64)
        )
        examples = self.examples.T.astype(np.float64)
        scores = np.zeros(len(texts))
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ examples
            top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
            weights = vote_weight(np.take_along_axis(similarities, top_k, axis=1))
            total_weight = np.maximum(weights.sum(axis=1), np.finfo(float).tiny)
            scores[start : start + _BLOCK_ROWS] = (weights * self.labels[top_k]).sum(
                axis=1
            ) / total_weight
        return pa.array(scores.round(9))


def vote_weight(similarities: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to weights steep enough that a few close examples outweigh many distant ones."""
    return np.maximum(similarities, 0) ** 8


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency in its feature group."""
    content, offsets = texts_to_bytes(texts)
    words = split_words(content, offsets, _WHITE_SPACE, fold_case=False)
    word_row_ids = words.owners

    prev_bytes = np.roll(content, 1).astype(np.uint16)
    prev_bytes[offsets[offsets < len(content)]] = ord(" ")
    byte_row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    word_hashes = np.fromiter(
        map(crc32, words.vocabulary.to_numpy(zero_copy_only=False)), np.int64
    )
    feature_groups = (
        (byte_row_ids, (prev_bytes << 8 | content) % _PAIR_TERMS, _PAIR_TERMS),
        (word_row_ids, (word_hashes % _WORD_TERMS)[words.ids], _WORD_TERMS),
        (word_row_ids, _encode_word_shapes(words.vocabulary)[words.ids], _SHAPE_TERMS),
        (
            word_row_ids,
            _encode_recurrence_distances(words, word_row_ids),
            _RECURRENCE_TERMS,
        ),
    )
    frequencies = []
    for row_ids, term_ids, num_terms in feature_groups:
        counts = np.bincount(
            row_ids * num_terms + term_ids, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        frequencies.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.sqrt(np.hstack(frequencies))


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word by its first, middle and last byte classes and its length bucket (short, medium or long)."""
    content, offsets = texts_to_bytes(vocabulary)
    starts, ends = offsets[:-1], offsets[1:]
    first, middle, last = (
        _BYTE_KIND_LOOKUP[content[pos]]
        for pos in (starts, (starts + ends) // 2, ends - 1)
    )
    return ((first * 6 + middle) * 6 + last) * 3 + np.digitize(ends - starts, [5, 16])


def _encode_recurrence_distances(words: WordBatch, row_ids: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each word bigram's previous occurrence in its text; 0 if none."""
    prev_ids = np.roll(words.ids, 1).astype(np.int64)
    prev_ids[words.offsets[words.offsets < len(prev_ids)]] = len(words.vocabulary)
    bigrams = (
        pa.array(prev_ids * len(words.vocabulary) + words.ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    bigrams, positions = np.divmod(
        np.sort(bigrams.astype(np.int64) << 32 | np.arange(len(bigrams))), 1 << 32
    )
    is_repeat = (bigrams[1:] == bigrams[:-1]) & (np.diff(row_ids[positions]) == 0)
    distance_buckets = np.zeros(len(bigrams), np.int64)
    distance_buckets[positions[1:][is_repeat]] = np.frexp(
        np.diff(positions)[is_repeat]
    )[1]
    return np.minimum(distance_buckets, _RECURRENCE_TERMS - 1)


def _pack_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in compute_term_weights(texts).astype(np.float16)],
        pa.binary(),
    )


def _compute_top_singular_vectors(
    matrix: np.ndarray, num_components: int
) -> np.ndarray:
    """Compute the top right singular vectors by randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projected = matrix @ basis
    return (
        basis
        @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, -num_components:]
    )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
