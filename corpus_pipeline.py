"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory, which holds
the labelled training data and the benchmark. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontamination import decontaminate
from tallyloom.llm.queries import (
    MIN_QUALITY,
    load_corpus_tokenizer,
    train_language_model,
    train_quality_model,
)
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.tables import read_corpus
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Table

# Low enough to keep a document that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with null or empty text."""
    return docs.filter(train_quality_model(spark, sf_dir).score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score below the language identification threshold."""
    return docs.filter(
        train_language_model(spark, sf_dir).identify("text")["score"]
        >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each document and drop documents with no words left."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as token ``ids``, setting ``lossless`` if they decode back to it (null counts as empty)."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        load_corpus_tokenizer().round_trip("text").alias("tokens"),
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "tokens.ids",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output to the table ``<target>/<stage>``.

    Each checkpoint is published atomically. Stages already checkpointed from ``sf_dir`` are skipped,
    so an interrupted run resumes where it stopped. Use a new ``target`` if the source tables change.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    source_properties = {"source": str(sf_dir)}
    for name, stage in STAGES:
        table = Table(spark, f"{target}/{name}")
        docs = (
            table.read()
            if table.properties() == source_properties
            else table.replace(stage(spark, docs, sf_dir), source_properties)
        )
    return docs
