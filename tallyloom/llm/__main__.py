"""Command-line entry point for corpus jobs, run with ``python -m tallyloom.llm`` or ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyloom.llm import queries
from tallyloom.session import create_session

JOBS = (
    queries.embedding_duplicates,
    queries.url_verdicts,
    queries.chat_transcripts,
    queries.quality_scores,
    queries.text_duplicates,
    queries.document_licenses,
    queries.document_languages,
    queries.token_digests,
    queries.benchmark_overlap,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job on a directory of corpus tables and write the result as Parquet. Never overwrites existing output."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyloom.llm", description=inspect.getdoc(main)
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("source", help="the folder of the corpus tables")
        subparser.add_argument("target", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(spark or create_session(), options.source).write.parquet(options.target)


if __name__ == "__main__":
    main()
