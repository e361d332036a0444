"""Tests for the factorisation machine and the quality classifier built on it."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from airledger.llm.examples import sample_labelled_docs
from airledger.llm.factorisation import FactorisationMachine, SparseRows
from airledger.llm.quality_classifier import QualityClassifier, TrainingConfig
from airledger.llm.queries import quality_scores
from airledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    add_conflicting_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(word_buckets=256, steps=300)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, label INT")


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(20, rank=3)
    model.weights, model.factors = rng.normal(size=20), rng.normal(size=(3, 20))
    features = rng.permutation(20)[:9]
    values = rng.normal(size=9)

    def brute_force_margin(entries):
        pairs = itertools.combinations(zip(features[entries], values[entries]), 2)
        interactions = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in pairs
        )
        return model.weights[features[entries]] @ values[entries] + interactions

    actual = model.margins(SparseRows(features, values, np.array([0, 1, 9])))
    assert actual == pytest.approx(
        [brute_force_margin(slice(0, 1)), brute_force_margin(slice(1, 9))]
    )


def test_learns_interaction_between_word_and_metadata(spark):
    docs = documents(
        spark, [(n, ["left", "rite"][n % 2]) for n in range(40)]
    ).withColumn("kind", col("doc_id") % 4 > 1)
    labels = {n: int(n % 4 in (1, 2)) for n in range(40)}
    classifier = QualityClassifier.fit(
        docs, make_labels(spark, labels.items()), [col("kind")], SMALL_TRAINING_CONFIG
    )
    assert {
        row.doc_id: round(row.score) for row in classifier.score(docs).collect()
    } == labels


def test_fit_and_score_handle_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]),
        (4, "x"),
        (None, "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    labels = make_labels(
        spark, [(0, 0), (1, None), (4, 0), (4, 1), (5, 7), (10, 1), (None, 1), (999, 0)]
    )
    scored = (
        QualityClassifier.fit(docs, labels, [col("n_chars")], SMALL_TRAINING_CONFIG)
        .score(docs)
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {round(row.score) for row in scored if row.text == "x"} == {1}
    assert len({row.score for row in scored if not row.text}) == 1
    assert all(carries_clashing_columns(row, "score") for row in scored)


def test_score_is_one_half_without_training_examples(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), make_labels(spark, [(1, 1)])
    )
    assert classifier.score(documents(spark, [])).isEmpty()
    assert classifier.score(documents(spark, [(1, "a b")])).first().score == 0.5


def test_sample_respects_limit_and_excludes_unmatched_labels(spark):
    sample = sample_labelled_docs(
        documents(spark, [(n, "a") for n in range(9)]),
        make_labels(spark, ((n, 1) for n in range(99))),
        5,
    )
    assert sample.count() == 5


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    held_out = (
        quality_scores(spark, medium_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= 0.97
