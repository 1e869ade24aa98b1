"""Language identification with a byte-level bidirectional gated recurrent network.

Text is split into consecutive windows, so a document of any length becomes a batch of short
sequences. The network predicts language probabilities for every byte, which are mean-pooled per
document. The score therefore also indicates how much of a mixed document is in its main language,
and per-position labels locate the others. Inference scans the corpus once and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.arrays import expand_ranges, group_into_lists, texts_to_bytes
from tallyloom.llm.recurrent import PADDING, Network, train
from tallyloom.llm.sampling import draw_sample
from tallyloom.llm.tasks import CHUNK_SIZE, apply_arrow_udf

UNDETERMINED = "und"

_WINDOW_BYTES, _WINDOWS_AT_ONCE = 64, 512
_LETTER_PATTERN = r"\p{L}"
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, lang: string, score: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: Network | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = 8_192,
        example_chars: int = 512,
        hidden_size: int = 8,
        updates: int = 200,
    ) -> LanguageModel:
        """Train a ``lang`` classifier on one ``example_chars`` passage from each of at most ``max_examples`` texts.

        The sample is stratified evenly by language and deduplicated. Rows with a null language or
        no letters are excluded. ``hidden_size`` is the state size per direction; increase it and
        ``updates`` for more than a handful of languages.
        """
        labeled = documents.select("text", "lang").filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        start = (
            F.pmod(
                F.hash("text"),
                F.greatest(F.length("text") - example_chars + 1, F.lit(1)),
            )
            + 1
        )
        passage = F.substring("text", start, example_chars).alias("passage")
        sample = draw_sample(labeled, max_examples, passage, "lang", stratum="lang")
        if not sample.num_rows:
            return cls((), None)
        languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, text_indices = _build_byte_windows(sample["passage"].combine_chunks())
        return cls(
            tuple(languages),
            train(windows, classes[text_indices], hidden_size, updates),
        )

    def identify(self, text: ColumnLike) -> Column:
        """Return a struct with the most likely ``lang`` of the whole ``text`` and its probability as ``score``.

        Ties go to the language that sorts first. The result is ``und`` with a score of 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        return apply_arrow_udf(self._identify, "lang string, score double", text)

    def spans(self, text: ColumnLike, reach: int = _WINDOW_BYTES) -> Column:
        """Segment the whole ``text`` into consecutive spans, each with a single ``lang``.

        Each character gets the most likely language within ``reach`` bytes of it. ``start`` and
        ``end`` are zero-based, end-exclusive character offsets, and ``score`` is the span's mean
        probability. Language boundaries are accurate to about one window (64 bytes). The list is
        empty whenever :meth:`identify` returns ``und``.
        """
        if not self.languages:
            return F.array().cast(_SPANS_SCHEMA)
        return apply_arrow_udf(
            partial(self._spans, reach=reach),
            _SPANS_SCHEMA,
            text,
            chunk_size=CHUNK_SIZE // len(self.languages),
        )

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probabilities, indexed by text and language."""
        windows, text_indices = _build_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            np.add.at(
                totals,
                text_indices[batch],
                self.network.probabilities(windows[:, batch]).sum(axis=1).T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = _has_letter(texts)
            pooled = self.pooled_probabilities(texts.filter(has_letter))
            predictions[has_letter] = np.array(self.languages, object)[
                pooled.argmax(axis=1)
            ]
            scores[has_letter] = pooled.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def _running_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return exclusive prefix sums of probabilities over the concatenated texts, by byte offset and language."""
        windows, _ = _build_byte_windows(texts)
        batches = (
            windows[:, start : start + _WINDOWS_AT_ONCE]
            for start in range(0, windows.shape[1], _WINDOWS_AT_ONCE)
        )
        byte_probs = [
            self.network.probabilities(batch).T[batch.T != PADDING] for batch in batches
        ]
        return np.concatenate([np.zeros((1, len(self.languages))), *byte_probs]).cumsum(
            axis=0
        )

    def _spans(self, texts: pa.Array, reach: int) -> pa.ListArray:
        texts = pc.if_else(_has_letter(texts), texts, "")
        (content, offsets), prefix_sums = texts_to_bytes(
            texts
        ), self._running_probabilities(texts)
        # A character starts at every byte that is not a UTF-8 continuation byte.
        char_starts = np.flatnonzero(content & 0xC0 != 0x80)
        text_indices = np.searchsorted(offsets, char_starts, "right") - 1
        low = np.maximum(char_starts - reach, offsets[text_indices])
        high = np.minimum(char_starts + reach + 1, offsets[text_indices + 1])
        labels = (prefix_sums[high] - prefix_sums[low]).argmax(axis=1)

        bounds = np.flatnonzero(
            np.diff(text_indices * len(self.languages) + labels, prepend=-1, append=-2)
        )
        text_indices = text_indices[bounds[:-1]]
        labels = labels[bounds[:-1]]
        byte_bounds = np.append(char_starts, len(content))[bounds]
        text_starts = np.searchsorted(char_starts, offsets[text_indices])
        fields = {
            "start": bounds[:-1] - text_starts,
            "end": bounds[1:] - text_starts,
            "lang": pa.array(self.languages).take(labels),
            "score": np.minimum(
                (
                    prefix_sums[byte_bounds[1:], labels]
                    - prefix_sums[byte_bounds[:-1], labels]
                )
                / np.diff(byte_bounds),
                1,
            ),
        }
        return group_into_lists(
            pa.record_batch(fields).to_struct_array(), text_indices, len(texts)
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, _LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows, indexed by time step and window, and the text index of each window."""
    content, offsets = texts_to_bytes(texts)
    lengths = np.diff(offsets)
    text_indices, window_indices = expand_ranges(
        np.zeros_like(lengths), -(-lengths // _WINDOW_BYTES)
    )
    content_mask = (
        np.arange(_WINDOW_BYTES)
        < (lengths[text_indices] - window_indices * _WINDOW_BYTES)[:, None]
    )
    windows = np.full(content_mask.shape, PADDING, np.int16)
    windows[content_mask] = content
    return np.ascontiguousarray(windows.T), text_indices
