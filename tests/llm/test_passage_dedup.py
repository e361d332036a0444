"""Tests for suffix arrays and passage deduplication against brute-force implementations."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.passage_dedup import remove_repeated_passages
from airledger.llm.queries import repeated_passages
from airledger.llm.suffix_arrays import SuffixArray
from airledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    add_conflicting_columns,
)


def brute_force_dedup(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        result[doc_id] = spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return result


def removed(spark, rows, window=100, **options):
    deduped = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in deduped
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=90).map(bytes),
    st.integers(1, 40),
)
def test_suffix_order_and_lcp_match_brute_force(data, depth):
    suffixes = SuffixArray(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffixes.order
    ]
    assert sorted(suffixes.order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert suffixes.common_prefixes(suffixes.order).tolist() == [0, *lcp_lengths]


def test_keeps_first_occurrence_and_matches_shorter_than_window(spark):
    passage = generate_prose(1)[:100]
    rows = [
        (7, f"<{passage}>"),
        (3, f"[{passage}]"),
        (9, f"({passage[:99]})"),
        (10, passage[:50]),
        (11, passage[50:]),
    ]
    actual = removed(spark, rows)
    assert actual[7] == ([(1, 101)], b"<>")
    assert [actual[doc_id][0] for doc_id in (3, 9, 10, 11)] == [[]] * 4


def test_edge_case_periodic_and_long_texts_match_brute_force(spark):
    long_text = generate_prose(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 70_000,
        "ab" * 300,
        "\0" * 150,
        "é" * 99 + "è",
        long_text,
        long_text[60_000:140_000] + long_text[:500],
    ]
    rows = list(enumerate(texts, -3))
    assert removed(spark, rows) == brute_force_dedup(rows, 100)


@pytest.mark.parametrize(("window", "bucket_pieces"), [(1, 4000), (17, 2), (100, 3)])
def test_skewed_anchors_do_not_affect_results(spark, window, bucket_pieces):
    rng = random.Random(window)
    line = generate_prose(3)[:95]
    rows = [
        (doc_id, "".join(rng.choices(["a", "b", "é", line], [9, 9, 2, 1], k=80)))
        for doc_id in range(60)
    ]
    assert removed(
        spark, rows, window, bucket_pieces=bucket_pieces
    ) == brute_force_dedup(rows, window)


def test_dedup_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_prose(4)
    docs = add_conflicting_columns(
        documents(spark, [(1, text), (1, text), (2, text), (2, text), (None, text)])
    )
    deduped = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [len(row.kept_bytes) for row in deduped] == [len(text)] * 3 + [0, 0]
    assert all(map(carries_clashing_columns, deduped))


def test_empty_input(spark):
    assert removed(spark, []) == {}


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_dedup(rows, 100).items()
    }
    assert set(map(tuple, repeated_passages(spark, small_dir).collect())) == expected
