"""Ready-to-run corpus jobs. Each takes a SparkSession and the directory containing the corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import div
from tallyloom.llm.chat import render_maximal_conversations
from tallyloom.llm.decontamination import with_overlap
from tallyloom.llm.embedding_dedup import find_near_duplicate_vectors
from tallyloom.llm.language import LanguageModel
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.quality import QualityModel
from tallyloom.llm.simhash import find_near_duplicate_texts
from tallyloom.llm.tables import read_corpus
from tallyloom.llm.tasks import create_temp_folder
from tallyloom.llm.tokenizer import Tokenizer
from tallyloom.llm.url_filter import ALLOW, BLOCK, UrlFilter, extract_host_and_path
from tallyloom.llm.warc import Archive
from tallyloom.sources.local import create_local_df

MIN_QUALITY = 0.7
TOKENIZER_FILE = "piece_bpe_32k.model"

# Crawl policy as (verdict, host, path) rules.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Holdout splits as (number of folds, fold excluded from training).
_QUALITY_FOLD, _LANGUAGE_FOLD = (4, 2), (3, 1)


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster each label's vectors at a cosine similarity of at least 0.98, and flag one per cluster to keep."""
    return find_near_duplicate_vectors(read_corpus(spark, source_dir, "embeddings"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule; unmatched URLs are allowed."""
    url_filter = UrlFilter.compile(
        create_local_df(spark, URL_RULES, "verdict string, host string, path string")
    )
    host, path = extract_host_and_path("url")
    pages_df = read_corpus(spark, source_dir, "pages").select(
        "page_id", host.alias("host"), path.alias("path")
    )
    return pages_df.withColumn("judged", url_filter.judge("host", "path")).select(
        *pages_df.columns, "judged.*"
    )


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render conversations with their training spans, excluding partial snapshots of longer conversations."""
    return render_maximal_conversations(read_corpus(spark, source_dir, "conversations"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality and flag the quarter held out from training."""
    score = train_quality_model(spark, source_dir).score("text")
    documents_df = read_corpus(spark, source_dir, "documents")
    scored_df = documents_df.select(
        "doc_id", _is_held_out(*_QUALITY_FOLD), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and flag the third held out from training."""
    prediction = train_language_model(spark, source_dir).identify("text")
    predictions_df = read_corpus(spark, source_dir, "documents").select(
        "doc_id", prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out(*_LANGUAGE_FOLD),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 4."""
    clusters_df = find_near_duplicate_texts(read_corpus(spark, source_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the licenses that each document declares."""
    return scan_licenses(read_corpus(spark, source_dir, "documents"))


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the token ids and decoded text."""
    tokens = load_corpus_tokenizer(tokenizer_dir).round_trip("text", packed=True)
    encoded_df = read_corpus(spark, source_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded_df.select(
        "doc_id",
        div(F.length("tokens.ids"), 4).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark item's 10-gram, or by a full match of a shorter item."""
    overlap_df = with_overlap(
        read_corpus(spark, source_dir, "documents"),
        read_corpus(spark, source_dir, "benchmark"),
    )
    return overlap_df.select(
        "row.doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read each record's metadata back through the index."""
    pages_df = read_corpus(spark, source_dir, "pages")
    archive = Archive(spark, target or create_temp_folder(spark, "archive").path)
    archive.write(pages_df)
    records_df = archive.fetch(pages_df, with_payload=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train the quality model, excluding the held-out quarter of the labels."""
    train_labels_df = read_corpus(spark, source_dir, "labels").filter(
        ~_is_held_out(*_QUALITY_FOLD)
    )
    return QualityModel.fit(
        read_corpus(spark, source_dir, "documents"), train_labels_df
    )


def train_language_model(spark: SparkSession, source_dir: str) -> LanguageModel:
    """Train the language identification model, excluding the held-out third of the documents."""
    return LanguageModel.fit(
        read_corpus(spark, source_dir, "documents").filter(
            ~_is_held_out(*_LANGUAGE_FOLD)
        )
    )


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``holdout_fold``; false for null ids."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )
