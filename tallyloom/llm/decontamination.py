"""Detect and remove benchmark passages in training documents.

Each task processes its documents one shard at a time and builds an FM-index over the shard's words.
Backward search locates every occurrence of each benchmark window (a word n-gram), and overlapping
or adjacent matches are merged into spans. The corpus is not shuffled, so neither duplicates nor
common passages can cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.llm.arrays import (
    WordBatch,
    expand_ranges,
    group_into_lists,
    split_words,
    texts_to_bytes,
)
from tallyloom.llm.fm_index import NO_WORD, UNKNOWN_WORD, FMIndex
from tallyloom.llm.tasks import CHUNK_SIZE, apply_arrow_udf
from tallyloom.sources.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_OVERLAP_SCHEMA = """struct<
    n_words: bigint, n_hit: bigint, items: array<string>,
    spans: array<struct<first_word: bigint, end_word: bigint>>, remainder: string
>"""


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the benchmark overlap search.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Each index covers about ``shard_bytes`` of whole documents. Every window is looked up in every
    shard, so prefer large shards for a large benchmark. At most ``broadcast_bytes`` of benchmark
    text, plus one item, are broadcast at a time; a larger benchmark requires multiple passes.
    """

    window_words: int = 10
    shard_bytes: int = CHUNK_SIZE
    broadcast_bytes: int = 8 << 20


DEFAULT_SEARCH_SETTINGS = SearchSettings()


def with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> DataFrame:
    """Return each document as a ``row`` struct, with an ``overlap`` struct comparing its ``text`` to ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word
    is matched if it falls within an occurrence of a benchmark window. ``overlap`` contains:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``items``: the distinct ``item_id`` values of the matching windows, as sorted strings;
    - ``spans``: the runs of matched words, as zero-based, end-exclusive word offsets;
    - ``remainder``: the text with each span replaced by a newline, or null if there are no spans.

    Null text has no words. An item with a null id still matches but is not listed. Duplicate
    documents each get a result, and benchmark items are deduplicated.
    """
    rows = documents.select(
        F.struct(*map(quoted, documents.columns)).alias("row"),
        F.lit(None).cast(_OVERLAP_SCHEMA).alias("overlap"),
    )
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    num_passes = _count_required_passes(items, settings.broadcast_bytes)
    for pass_index in range(num_passes):
        windows = _BenchmarkWindows.of(
            items.filter(_assign_pass(num_passes) == pass_index).toArrow(),
            settings.window_words,
        )
        broadcast_windows = documents.sparkSession.sparkContext.broadcast(windows)
        overlap = apply_arrow_udf(
            partial(_search_shard, broadcast_windows),
            _OVERLAP_SCHEMA,
            "row.text",
            "overlap",
            chunk_size=settings.shard_bytes,
        )
        rows = rows.withColumn("overlap", overlap)
        if pass_index < num_passes - 1:
            rows = materialize(rows, "overlaps")
            broadcast_windows.unpersist()
    return rows


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> DataFrame:
    """Remove the spans found by :func:`with_overlap` from each document's ``text``.

    Documents in which every word matches are dropped. Documents with no match, including those with
    null text, are unchanged. If an ``n_chars`` column exists, it is recomputed for modified rows.
    """
    remainder = F.col("overlap.remainder")
    cleaned_row = F.col("row").withField("text", remainder)
    if "n_chars" in documents.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length(remainder).cast(documents.schema["n_chars"].dataType)
        )
    return (
        with_overlap(documents, benchmark, settings)
        .filter(
            remainder.isNull() | (F.col("overlap.n_hit") < F.col("overlap.n_words"))
        )
        .select(
            F.when(remainder.isNull(), F.col("row")).otherwise(cleaned_row).alias("row")
        )
        .select("row.*")
    )


def _assign_pass(num_passes: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes))


def _count_required_passes(items: DataFrame, max_bytes: int) -> int:
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_passes = 1
    while True:
        pass_sizes = items.groupBy(_assign_pass(num_passes)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_size = pass_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= max_bytes:
            return num_passes
        num_passes = num_passes * largest_size // max_bytes + 1


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Distinct benchmark windows, stored as rows of word ids, and the items that contain each window."""

    vocabulary: pa.Array
    phrases: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = split_words(
            *texts_to_bytes(items["text"].combine_chunks()), _SEPARATORS, fold_case=True
        )
        starts = words.offsets[:-1]
        counts = np.diff(words.offsets)
        lengths = np.minimum(counts, window_words)
        item_indices, ends = expand_ranges(
            starts + lengths, (counts - lengths + 1) * (counts > 0)
        )
        columns = [
            np.where(
                ends - lag >= starts[item_indices],
                words.ids[np.maximum(ends - lag, 0)],
                NO_WORD,
            )
            for lag in range(window_words, 0, -1)
        ]
        phrases, phrase_ids = np.unique(
            np.stack(columns, axis=1), axis=0, return_inverse=True
        )
        sort_order = np.argsort(phrase_ids)
        item_ids = items["item_id"].combine_chunks().take(item_indices[sort_order])
        return cls(
            words.vocabulary,
            phrases,
            group_into_lists(item_ids, phrase_ids[sort_order], len(phrases)),
        )

    def find(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window id, text index and starting word offset of every match in a shard."""
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        num_texts = len(words.offsets) - 1
        index = FMIndex(
            np.insert(words.ids + num_texts, words.offsets[1:], np.arange(num_texts))
        )
        benchmark_word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.full(len(self.vocabulary) + 1, UNKNOWN_WORD, np.int32)
        symbols[benchmark_word_ids] = np.arange(len(benchmark_word_ids)) + num_texts
        symbols[NO_WORD] = NO_WORD
        window_ids, positions = index.occurrences(symbols[self.phrases])
        text_indices = np.searchsorted(
            words.offsets[1:] + np.arange(num_texts), positions
        )
        return window_ids, text_indices, positions - text_indices


def _search_shard(
    shared: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Compute the overlap with the broadcast windows and merge it with the results of ``earlier`` passes."""
    windows: _BenchmarkWindows = shared.value
    content, offsets = texts_to_bytes(texts)
    words = split_words(content, offsets, _SEPARATORS, fold_case=True)
    window_ids, text_indices, starts = windows.find(words)
    ends = starts + (windows.phrases[window_ids] != NO_WORD).sum(axis=1)
    items = _merge_items(
        windows.items, window_ids, text_indices, pc.struct_field(earlier, "items")
    )
    text_indices, starts, ends = _merge_spans(
        words, text_indices, starts, ends, pc.struct_field(earlier, "spans")
    )

    remainders: list[bytes | None] = [None] * len(texts)
    for text_index, first_span, num_spans in zip(
        *np.unique(text_indices, return_index=True, return_counts=True)
    ):
        spans = slice(first_span, first_span + num_spans)
        clean_starts = [offsets[text_index], *words.byte_ends[ends[spans] - 1]]
        clean_ends = [*words.byte_starts[starts[spans]], offsets[text_index + 1]]
        remainders[text_index] = b"\n".join(
            content[start:end].tobytes() for start, end in zip(clean_starts, clean_ends)
        )

    text_starts = words.offsets[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["first_word", "end_word"]
    )
    fields = {
        "n_words": np.diff(words.offsets),
        "n_hit": np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        "items": items,
        "spans": group_into_lists(spans, text_indices, len(texts)),
        "remainder": pa.array(remainders, pa.string()),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_spans(
    words: WordBatch,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    earlier: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their text indices, starts and ends in sorted order."""
    prev_text_indices = earlier.value_parent_indices().to_numpy()
    prev_starts, prev_ends = (
        field.to_numpy() + words.offsets[prev_text_indices]
        for field in earlier.flatten().flatten()
    )
    spans = np.hstack(
        [[text_indices, starts, ends], [prev_text_indices, prev_starts, prev_ends]]
    )
    text_indices, starts, ends = spans[:, np.argsort(spans[1])]
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )


def _merge_items(
    items: pa.ListArray,
    window_ids: np.ndarray,
    text_indices: np.ndarray,
    earlier: pa.ListArray,
) -> pa.ListArray:
    """Return the sorted, distinct item ids that each text matched in this pass or an earlier one."""
    text_indices, window_ids = np.divmod(
        np.unique(text_indices * len(items) + window_ids), max(len(items), 1)
    )
    bounds = np.searchsorted(text_indices, np.arange(len(earlier) + 1))
    merged = [item_ids or [] for item_ids in earlier.to_pylist()]
    for text_index in np.unique(text_indices):
        item_ids = (
            items.take(window_ids[bounds[text_index] : bounds[text_index + 1]])
            .flatten()
            .unique()
            .drop_null()
        )
        merged[text_index] = sorted({*merged[text_index], *item_ids.to_pylist()})
    return pa.array(merged, pa.list_(pa.string()))
