"""Tests for the corpus job CLI."""

import pytest
from pyspark.errors import AnalysisException

from tallyloom.llm.__main__ import main
from tallyloom.llm.duckdb_sql import URL_VERDICTS
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows


def test_job_writes_output_and_fails_if_target_exists(spark, awkward_corpus, tmp_path):
    target = f"{tmp_path}/verdicts"
    main(["url_verdicts", awkward_corpus, target], spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token_digests", awkward_corpus, target], spark)
    assert_same_rows(
        spark.read.parquet(target), run_corpus_sql(awkward_corpus, URL_VERDICTS)
    )
