"""Corpus operators with production settings, exposed as functions of a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    floor,
    lit,
    log2,
    octet_length,
    sha2,
    size,
)

from airledger.llm import pieces, warc
from airledger.llm.exact_dedup import find_exact_duplicates
from airledger.llm.examples import held_out
from airledger.llm.frames import with_row_index, text_or_empty
from airledger.llm.jaccard_join import cluster_near_duplicates
from airledger.llm.mixing import plan_mix
from airledger.llm.passage_dedup import remove_repeated_passages
from airledger.llm.piece_model import PieceModel
from airledger.llm.quality_classifier import QualityClassifier
from airledger.llm.quality_rules import evaluate_quality
from airledger.llm.tables import read_corpus_table
from airledger.llm.toxicity import ToxicityClassifier
from airledger.sources.scratch import Scratch

# Data mix settings: round-robin source weights, size relative to the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2

MODEL_FILE = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    length_bucket = floor(log2("n_chars"))
    classifier = QualityClassifier.fit(
        docs,
        _read_training_labels(spark, data_dir, "quality"),
        metadata=[length_bucket],
    )
    return _select_predictions(
        classifier.score(docs.select("doc_id", "text", "n_chars")), threshold=0.5
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and return the record index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    null_columns = (lit(None).alias(name) for name in ("fetched_at", "http_head"))
    archive_path = Scratch(spark, "archives").child("pages")
    warc.write_archives(
        pages.select("page_id", "url", *null_columns, col("html").alias("payload")),
        archive_path,
    )
    index = warc.index_records(warc.read_archives(spark, archive_path))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, excluding held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = ToxicityClassifier.fit(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(classifier.score(docs), threshold=0.7)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarise the result for each document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest language reference, and pass/fail flags."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_source_weights(docs), MIX_VOLUME, MAX_COPIES)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, load_production_model(spark), verify=True)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), asc_nulls_last("source"), "place"
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("place") % len(SOURCE_WEIGHTS)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def load_production_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceModel:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return pieces.load_model(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out()).select("doc_id", col(label_column).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
