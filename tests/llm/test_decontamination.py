"""Test the FM-index and benchmark overlap detection against brute-force search."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.decontamination import SearchSettings, decontaminate, with_overlap
from tallyloom.llm.fm_index import NO_WORD, FMIndex, suffix_array
from tests.llm.support import table, with_conflicting_columns
from tests.support import plan_of, to_sorted_rows


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(tokens, patterns):
    symbols = [*tokens, *tokens, 4]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    padded = np.array(
        [[NO_WORD] * (4 - len(pattern)) + pattern for pattern in patterns], int
    ).reshape(-1, 4)
    expected = [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(zip(*FMIndex(np.array(symbols)).occurrences(padded))) == expected


@pytest.mark.parametrize(
    "search",
    [SearchSettings(4), SearchSettings(4, shard_bytes=3_000, broadcast_bytes=100)],
)
def test_overlaps_do_not_depend_on_shards_or_passes(spark, search):
    rng = Random(0)

    def make_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "B", "c1", "é", "É"], k=rng.randint(min_words, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n"]) for word in words
        ).strip()

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("B", "b"))

    benchmark_texts = [make_text(3, 8) for _ in range(14)]
    texts = [make_text(0, 40) for _ in range(200)]
    expected = []
    for doc_id, words in enumerate(map(tokenize, texts)):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item_words in enumerate(map(tokenize, benchmark_texts)):
            ngram_size = min(len(item_words), 4)
            ngrams = [
                item_words[start : start + ngram_size]
                for start in range(len(item_words) - ngram_size + 1)
            ]
            for start in range(len(words)):
                if words[start : start + ngram_size] in ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(str(item_id))
        remainder = [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]
        num_spans = sum(
            position - 1 not in matched_positions for position in matched_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids),
                num_spans,
                remainder if matched_positions else None,
            )
        )

    documents_df = table(spark, "documents", enumerate(texts))
    benchmark_df = table(spark, "benchmark", enumerate(benchmark_texts))
    overlaps_df = with_overlap(documents_df, benchmark_df, search)
    assert "Exchange" not in plan_of(overlaps_df)
    actual = sorted(overlaps_df.select("row.doc_id", "overlap.*").collect())
    assert [
        (*row[:4], len(row.spans), row.remainder and tokenize(row.remainder))
        for row in actual
    ] == expected


def test_removes_contaminated_spans_and_preserves_other_data(spark):
    rows = [
        (1, "Größe: Two plus TWO? Fine.", "en", "web", 26),
        (2, "two plus two"),
        (3, None),
    ]
    documents_df = with_conflicting_columns(
        table(spark, "documents", [*rows, (4, "two", None, None, 7), (5, "plus two")])
    )
    cleaned_df = decontaminate(
        documents_df, table(spark, "benchmark", [(1, "two plus two")])
    )
    assert cleaned_df.dtypes == documents_df.dtypes
    expected = [
        (1, "Größe: \n? Fine.", 15),
        (3, None, None),
        (4, "two", 7),
        (5, "plus two", None),
    ]
    assert to_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == expected
    assert to_sorted_rows(
        decontaminate(documents_df, table(spark, "benchmark", []))
    ) == to_sorted_rows(documents_df)
