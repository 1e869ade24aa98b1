"""Every corpus query covers all rows of awkward and of empty tables, and agrees with its SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tallyloom.llm import duckdb_sql, queries
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, to_sorted_rows

QUERY_GRAINS = {
    queries.embedding_duplicates: ("embeddings", "vec_id"),
    queries.url_verdicts: ("pages", "page_id"),
    queries.quality_scores: ("documents", "doc_id"),
    queries.text_duplicates: ("documents", "doc_id"),
    queries.document_licenses: ("documents", "doc_id"),
    queries.document_languages: ("documents", "doc_id"),
    queries.token_digests: ("documents", "doc_id"),
    queries.benchmark_overlap: ("documents", "doc_id"),
    queries.archived_pages: ("pages", "page_id"),
}


@pytest.mark.parametrize("corpus", ["awkward_corpus", "empty_corpus"])
def test_every_input_row_gets_one_result(spark, corpus, request, subtests):
    source_dir = request.getfixturevalue(corpus)

    def compare(query, name, key):
        assert to_sorted_rows(query(spark, source_dir), key) == to_sorted_rows(
            pq.read_table(f"{source_dir}/{name}.parquet"), key
        )

    with ThreadPoolExecutor(4) as pool:
        outcomes = {
            query.__name__: pool.submit(compare, query, *rows)
            for query, rows in QUERY_GRAINS.items()
        }
    for name, outcome in outcomes.items():
        with subtests.test(name):
            outcome.result()


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.url_verdicts, duckdb_sql.URL_VERDICTS, id="url_verdicts"),
        pytest.param(
            queries.benchmark_overlap,
            duckdb_sql.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.archived_pages, duckdb_sql.ARCHIVED_PAGES, id="archived_pages"
        ),
    ],
)
def test_queries_match_their_sql(spark, corpus, request, query, sql):
    source_dir = request.getfixturevalue(corpus)
    assert_same_rows(query(spark, source_dir), run_corpus_sql(source_dir, sql))
