"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from airledger.llm import jaccard_join
from airledger.llm.components import find_connected_components
from airledger.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from airledger.llm.queries import near_copies
from airledger.llm.tables import read_corpus_table
from airledger.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    add_conflicting_columns,
    words,
)


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    )


def all_links(rows, width, threshold):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    pairs = itertools.combinations(
        sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2
    )
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
    }
    return shingles, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_clusters(rows, width=5, threshold=0.75):
    shingles, edges = all_links(rows, width, threshold)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    }


def generate_dense_corpus(seed):
    """Generate documents from a small vocabulary so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12))))
        for doc_id in range(160)
    ]


def test_clusters_match_brute_force_on_threshold_edge_cases_variants_and_chains(spark):
    rng = random.Random(0)
    base_words = words(1, 150)
    long_doc_words = words(2, 40_000)
    chain_words = words(3, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo",
        "ÄB",
        "äb",
        " ".join(long_doc_words),
        " ".join(long_doc_words[4000:]),
    ]
    texts += [" ".join(words(4, 104)[:count]) for count in (104, 79)] + [
        " ".join(words(5, 104)[:count]) for count in (104, 78)
    ]
    texts += [
        " ".join(
            f"edit{variant}" if rng.random() < 0.015 else word for word in base_words
        )
        for variant in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 12)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert set(
        map(tuple, cluster_near_duplicates(documents(spark, rows)).collect())
    ) == brute_force_clusters(rows)


def test_finds_clusters_not_connected_by_group_leaders_alone(foreign_spark):
    rows = generate_dense_corpus(1)
    actual = cluster_near_duplicates(documents(foreign_spark, rows), 1, 0.7)
    assert set(map(tuple, actual.collect())) == brute_force_clusters(rows, 1, 0.7)


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(jaccard_join, "_TILE", 2)
    rows = generate_dense_corpus(2)
    shingles, edges = all_links(rows, 1, threshold)
    set_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingles.items())
    }
    members, pairs = find_similar_pairs(documents(spark, rows), 1, threshold)
    assert {row.doc_id: row.set_id for row in members.collect()} == {
        doc_id: set_ids[shingles[doc_id]] for doc_id in shingles
    }
    expected = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= set(set_ids.values())
    ]
    assert sorted(map(tuple, pairs.collect())) == expected


def test_dedup_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_prose(6)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    deduped = (
        drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduped] == [None, 1, 1, 3, 4]
    assert all(map(carries_clashing_columns, deduped))


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900))],
        "a LONG, b LONG",
    )
    with Scratch(spark) as scratch:
        roots = dict(find_connected_components(edges, scratch).collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert set(
        map(tuple, near_copies(spark, small_dir).collect())
    ) == brute_force_clusters(rows)
