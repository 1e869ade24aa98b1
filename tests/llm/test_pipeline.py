"""Per-stage and end-to-end tests for the corpus pipeline."""

from unittest.mock import Mock, patch

import pytest

import corpus_pipeline
from tallyloom.llm.tables import read_corpus
from tallyloom.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import Interrupted, killed_before_commit, to_sorted_rows

ADVERT_IDS = list(range(40, 60))


@pytest.mark.parametrize(
    ("stage", "dropped", "kept"),
    [
        (
            corpus_pipeline.keep_good_quality,
            [*ADVERT_IDS, 61, 62],
            [None, 0, 1, 60, 65],
        ),
        (corpus_pipeline.keep_known_languages, [61, 62, 63, 64], [None, 0, 1, 60, 65]),
        (corpus_pipeline.keep_one_of_each, [60, 62, 63], [None, 0, 1, 61, 65]),
        (corpus_pipeline.cut_benchmark_passages, [64, 67], [None, 0, 61, 62, 65, 66]),
    ],
)
def test_stage_filters_edge_case_rows_and_preserves_columns(
    spark, awkward_corpus, stage, dropped, kept
):
    documents_df = with_conflicting_columns(
        read_corpus(spark, awkward_corpus, "documents")
    )
    result_df = materialize(stage(spark, documents_df, awkward_corpus), "stage")
    assert result_df.dtypes == documents_df.dtypes
    scores_by_id = dict(to_sorted_rows(result_df, "doc_id", "score"))
    assert scores_by_id.keys().isdisjoint(dropped) and all(
        scores_by_id[doc_id] == "extra" for doc_id in kept
    )


def test_pipeline_keeps_each_clean_document_once(spark, awkward_corpus):
    rows = to_sorted_rows(
        corpus_pipeline.run(spark, awkward_corpus),
        "doc_id",
        "lossless",
        "n_tokens",
        "ids",
    )
    assert [row[0] for row in rows] == [None, 0, 1, 2, *range(2, 40), 65, 66]
    assert all(
        lossless and token_count == len(token_ids) > 2
        for _, lossless, token_count, token_ids in rows
    )


def test_interrupted_run_resumes_from_first_uncommitted_stage(
    spark, awkward_corpus, empty_corpus, tmp_path
):
    first_stage = Mock(
        side_effect=lambda spark, docs, sf_dir: docs.filter("doc_id BETWEEN 3 AND 5")
    )
    last_stage = Mock(side_effect=corpus_pipeline.tokenize)
    with patch.object(
        corpus_pipeline, "STAGES", [("first", first_stage), ("last", last_stage)]
    ):
        with killed_before_commit("last"), pytest.raises(Interrupted):
            corpus_pipeline.run_with_checkpoints(spark, awkward_corpus, str(tmp_path))
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, awkward_corpus, str(tmp_path)
        )
        assert (first_stage.call_count, last_stage.call_count) == (1, 2)
        assert to_sorted_rows(result_df, "doc_id", "lossless") == [
            (3, True),
            (4, True),
            (5, True),
        ]
        assert corpus_pipeline.run_with_checkpoints(
            spark, empty_corpus, str(tmp_path)
        ).isEmpty()


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
