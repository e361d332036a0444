"""Tests for exact deduplication using content-defined chunking."""

import hashlib

import pytest
from pyspark.sql.functions import col

from airledger.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from airledger.llm.queries import exact_copies
from airledger.statements import load_statement
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    run_corpus_sql,
    add_conflicting_columns,
)


def collect_chunks(spark, texts, chunking):
    rows = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(chunking.chunks(col("text")))
        .collect()
    )
    return [list(map(bytes, row[0])) for row in rows]


def test_chunks_reconstruct_text_and_respect_max_bytes(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "  a  b  ", generate_prose(1)]
    chunked_texts = collect_chunks(
        spark, texts, ChunkingConfig(mean_words=3, max_bytes=15)
    )
    assert [b"".join(chunks).decode() for chunks in chunked_texts] == texts
    assert max(len(chunk) for chunks in chunked_texts for chunk in chunks) == 15


def test_insertion_changes_only_nearby_chunks(spark):
    before, after = collect_chunks(
        spark,
        [generate_prose(2, 2000), "Two more " + generate_prose(2, 2000)],
        ChunkingConfig(mean_words=16),
    )
    assert len(before) > 50 and len(set(before) - set(after)) <= 1


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(4, 20, fingerprint_bits=1)],
    ids=["standard", "colliding"],
)
def test_only_identical_texts_are_grouped(spark, chunking):
    long_text = generate_prose(3, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a  b",
        "a b ",
        "A b",
        "b a",
        "y",
        "z",
        long_text,
        long_text,
        long_text + ".",
        *["hot"] * 50,
    ]
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    actual = find_exact_duplicates(
        documents(spark, enumerate(texts)), chunking
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_texts_differing_in_invalid_utf8_bytes_are_distinct(spark):
    docs = spark.createDataFrame(
        [(1, b"a \xfe"), (2, b"a \xff")], "doc_id LONG, text BINARY"
    )
    assert [row.kept for row in find_exact_duplicates(docs).collect()] == [True, True]


def test_dedup_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (5, "d"),
        (6, "d"),
    ]
    deduped = (
        drop_exact_duplicates(add_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in deduped] == [
        (None, "b"),
        (2, "a"),
        (4, ""),
        (5, "c"),
        (6, "d"),
    ]
    assert all(map(carries_clashing_columns, deduped))


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        exact_copies(spark, medium_dir),
        run_corpus_sql(load_statement("llm/exact_copies"), medium_dir),
    )
