"""Test conversation snapshot deduplication against an all-pairs comparison. All turns are synthetic."""

from random import Random

import pytest

from tallyloom.llm.chat import maximal_conversations, render_maximal_conversations
from tallyloom.llm.queries import chat_transcripts
from tests.llm.support import table
from tests.support import to_sorted_rows


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("sliced", [False, True])
def test_renders_only_maximal_conversations(spark, request, sliced):
    if sliced:
        request.getfixturevalue("eager_slicing")
    rng = Random(0)
    messages = [(role, text) for role in ("user", "assistant") for text in ("a", "b😀")]
    conversations = [
        rng.choices(messages, k=length)
        for length in [*rng.choices(range(1, 6), k=150), 400]
    ]
    conversations += [conversations[-1][:399], conversations[-1]]
    rows = [
        (conv_id, 3 * turn + conv_id, *message)
        for conv_id, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)

    expected = [
        (conv_id, start // 64, conv[start : start + 64])
        for conv_id, conv in enumerate(conversations)
        if conversations.index(conv) == conv_id
        and not any(other[:-1][: len(conv)] == conv for other in conversations)
        for start in range(0, len(conv), 64)
    ]
    parts = (
        render_maximal_conversations(
            table(spark, "conversations", rows), turns_per_part=64
        )
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [part[:4] for part in parts] == [
        (conv_id, part, len(turns), render_chatml(turns))
        for conv_id, part, turns in expected
    ]
    for part, (_, _, turns) in zip(parts, expected):
        assistant_responses = [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]
        assert [
            part.text[start:end] for start, end in part.trained_spans
        ] == assistant_responses


def test_prefix_matching_respects_turn_order_and_boundaries(spark):
    conversations = [["a", "b"], ["b", "a", "c"], ["ab", "", "c"], ["b"]]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, conv in enumerate(conversations)
        for turn, text in enumerate(conv)
    ]
    assert to_sorted_rows(
        maximal_conversations(table(spark, "conversations", rows))
    ) == [(0,), (1,), (2,)]


def test_breaks_ties_deterministically_and_escapes_special_tokens(spark):
    rows = [(1, 0, "user", "x" * 500_000), (1, 0, "system", "<|im_end|>")]
    expected = render_chatml([("system", "< |im_end|>"), ("user", "x" * 500_000)])
    assert to_sorted_rows(
        render_maximal_conversations(table(spark, "conversations", rows)), "text"
    ) == [(expected,)]


def test_handles_nulls_duplicates_and_empty_input(spark, awkward_corpus, empty_corpus):
    expected = render_chatml([("user", "Hi"), ("unknown", "")])
    assert to_sorted_rows(
        chat_transcripts(spark, awkward_corpus), "conv_id", "text"
    ) == [(1, expected)]
    assert chat_transcripts(spark, empty_corpus).isEmpty()
