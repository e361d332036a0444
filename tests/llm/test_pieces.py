"""Tests for SentencePiece encoding against the reference library, and for round-trip decoding."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece

from airledger.llm.piece_model import PieceModel
from airledger.llm.pieces import decode, encode, load_model
from airledger.llm.queries import MODEL_FILE, encoded_documents
from airledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def model(spark, model_file):
    return load_model(spark, model_file.as_uri())


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(1)
    vocabulary = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        "▁a▁",
        "a" * 3000,
        "=" * 200,
        generate_prose(1, 50_000),
    ]
    texts += [" " * count + "the" + " " * count for count in range(70)]
    texts += [
        "".join(rng.choices(vocabulary[: rng.choice([50, 2000, None])], k=12))
        for _ in range(3000)
    ]
    decoded = (
        decode(encode(documents(spark, enumerate(texts)), model, verify=True), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in decoded] == library.encode(
        [text or "" for text in texts]
    )
    assert [row.text for row in decoded] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.round_trip for row in decoded] == [
        "▁" not in (text or "") for text in texts
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("hello")
    sequences = [
        None,
        [],
        [1, 2],
        [1, *hello_ids, 2],
        [0, None, -5, 99_999],
        [3 + 0xFF],
        [3 + 0x20, *hello_ids],
    ]
    decoded = decode(
        spark.createDataFrame(
            list(enumerate(sequences)), "n INT, token_ids ARRAY<INT>"
        ),
        model,
    )
    assert [row.text for row in decoded.orderBy("n").collect()] == [
        "",
        "",
        "",
        "hello",
        " ⁇ " * 4,
        "�",
        "  hello",
    ]


def test_encode_handles_duplicate_rows_null_ids_and_extra_columns(
    spark, model, library
):
    encoded = encode(
        add_conflicting_columns(
            documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
        ),
        model,
    ).collect()
    assert [row.token_ids for row in encoded] == [library.encode("a b")] * 3
    assert all(carries_clashing_columns(row, "token_ids") for row in encoded)


def test_empty_input(spark, model):
    assert decode(encode(documents(spark, []), model), model).isEmpty()


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="byte-pair"):
        PieceModel(b"\x12\x02\x18\x01")


def test_query_matches_sentencepiece_on_sample_documents(spark, small_dir, library):
    rows = (
        encoded_documents(spark, small_dir)
        .join(read_corpus_table(spark, small_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 200 and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
    )
    assert [row.token_ids for row in rows] == library.encode([row.text for row in rows])
