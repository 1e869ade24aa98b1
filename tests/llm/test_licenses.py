"""Tests for detecting license notices embedded in synthetic text."""

from random import Random

import pytest

from tallyloom.llm import licenses
from tallyloom.llm.license_templates import TEMPLATES
from tallyloom.llm.licenses import ScanSettings, scan_licenses
from tallyloom.sources.scratch import materialize
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import plan_of, to_sorted_rows


def test_detects_all_templates_at_varied_offsets_without_python_udfs(
    spark, monkeypatch
):
    rng, plans = Random(0), []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda *args: plans.append(plan_of(args[0])) or materialize(*args),
    )
    cases = [
        (
            name,
            f"{generate_text(rng, words_before)} {text.upper()}\n{generate_text(rng, words_after)}",
        )
        for name, text in TEMPLATES
        for words_before, words_after in [(0, 0), (1, 30), (22, 0), (43, 9)]
    ]
    result_df = scan_licenses(
        table(
            spark,
            "documents",
            [(doc_id, text) for doc_id, (_, text) in enumerate(cases)],
        )
    )
    assert to_sorted_rows(result_df) == [
        (doc_id, [name], 1) for doc_id, (name, _) in enumerate(cases)
    ]
    assert not any(
        operator in plan
        for plan in [*plans, plan_of(result_df)]
        for operator in ("Python", "InArrow", "NestedLoop")
    )


@pytest.mark.parametrize("band_rows", [1, 2])
def test_edited_notices_match_according_to_containment_threshold(spark, band_rows):
    rng = Random(1)
    template = [f"w{i}" for i in range(42)]

    def get_shingles(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:]))

    texts = []
    for _ in range(120):
        words = list(template)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 50))} {' '.join(words)} {generate_text(rng, 20)}"
        )
    containment_scores = [
        len(get_shingles(template) & get_shingles(text.split())) / 40 for text in texts
    ]
    assert min(containment_scores) < 0.8 in containment_scores

    documents_df = table(spark, "documents", enumerate(texts))
    settings = ScanSettings(band_rows=band_rows)
    result_df = scan_licenses(
        documents_df, [("Own", " ".join(template)), ("Short", "w1 w2")], settings
    )
    expected = [
        (doc_id, ["Own"], score) if score >= 0.8 else (doc_id, [], None)
        for doc_id, score in enumerate(containment_scores)
    ]
    assert to_sorted_rows(result_df) == expected
    assert (1 - settings.band_collision) ** settings.bands <= settings.miss_probability


def test_handles_edge_case_rows(spark):
    dual_license_text = (
        "Released under the MIT License. " * 500
        + generate_text(Random(2), 50_000)
        + " Licensed under CC BY-NC 4.0."
    )
    rows = [
        (None, "CC BY 4.0"),
        (1, None),
        (2, ""),
        (3, "rights"),
        (4, dual_license_text),
        (5, "CC BY 4.0"),
        (5, "CC BY 4.0"),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            table(spark, "documents", [*rows, (5, "none here, at all")])
        )
    )
    expected = [
        (None, ["CC-BY-4.0"]),
        (1, []),
        (2, []),
        (3, []),
        (4, ["CC-BY-NC-4.0", "MIT"]),
        (5, []),
    ]
    assert to_sorted_rows(result_df, "doc_id", "licenses") == [
        *expected,
        (5, ["CC-BY-4.0"]),
        (5, ["CC-BY-4.0"]),
    ]


def test_templates_over_broadcast_limit_use_multiple_passes_and_keep_best_match(
    spark, monkeypatch
):
    shared_text = " ".join(f"w{i}" for i in range(20))
    templates = [
        ("V1", f"{shared_text} one"),
        ("Other", "x y z"),
        ("V2", f"{shared_text} two"),
    ]
    documents_df = table(
        spark, "documents", [(1, f"{shared_text} two"), (2, f"x y z {shared_text} one")]
    )
    materialize_calls = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda *args: materialize_calls.append(args) or materialize(*args),
    )
    result_df = scan_licenses(
        documents_df, templates, ScanSettings(broadcast_chars=100)
    )
    assert to_sorted_rows(result_df) == [(1, ["V2"], 1), (2, ["Other", "V1"], 1)]
    assert len(materialize_calls) == 2
