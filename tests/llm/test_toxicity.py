"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import itertools
import math
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.characters import SEPARATOR, CharacterModel
from airledger.llm.deobfuscation import Deobfuscator, deobfuscate, readings, symbol_of
from airledger.llm.queries import toxicity_scores
from airledger.llm.tables import read_corpus_table
from airledger.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    add_conflicting_columns,
)

INSULTS = "idiot", "loser", "fool"
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "1o$3r": "loser",
    "L O S E R": "loser",
    "i.d.i.o.t": "idiot",
    "i d i o t": "idiot",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t": "idiot",
    "i--d--i--o--t": "idiot",
    "1 - d - 1 - 0 - t": "idiot",
    "id--iot": "idiot",
    "idi ot": "idiot",
    "los er": "loser",
    "l 0 s 3 r": "loser",
    "idiiiiiot": "idiot",
    "foooooool": "fool",
    "id!*t": "idiot",
    "lo​ser": "loser",
}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            (
                n,
                f"{generate_prose(n)} {INSULTS[n % 3] if n < 30 else ''} {generate_prose(-n - 999)}",
            )
            for n in range(150)
        ],
    )


@pytest.fixture(scope="module")
def characters(corpus):
    return CharacterModel.count(corpus)


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = spark.createDataFrame(
        [*((n, int(n < 30)) for n in range(150)), (None, 1), (7, None)],
        "doc_id LONG, label INT",
    )
    return ToxicityClassifier.fit(
        add_conflicting_columns(
            corpus.union(documents(spark, enumerate(EDGE_CASE_TEXTS, 100)))
        ),
        labels,
    )


def test_deobfuscate_restores_obfuscated_words_and_only_lowercases_plain_text(
    spark, characters
):
    plain_texts = [generate_prose(500), "In 2024, 15 of 30 paid $5!!!", "the fool", ""]
    texts = [
        *plain_texts,
        *(f"the {obfuscated}, of" for obfuscated in OBFUSCATED_INSULTS),
    ]
    restored = [
        row.restored
        for row in deobfuscate(documents(spark, enumerate(texts)), characters)
        .orderBy("doc_id")
        .collect()
    ]
    assert restored == [
        *map(str.lower, plain_texts),
        *(f"the {word}, of" for word in OBFUSCATED_INSULTS.values()),
    ]


def test_language_model_determines_whether_fragments_are_merged(spark, corpus):
    model = CharacterModel.count(
        corpus.union(documents(spark, [(200, "it is the stupid fool " * 10)]))
    )
    restored = (
        deobfuscate(documents(spark, [(1, "It is a stu pid fool, in a 5 to 1")]), model)
        .first()
        .restored
    )
    assert restored == "it is a stupid fool, in a 5 to 1"


@pytest.mark.parametrize(
    "span", ["1d10t", "f 0 0 1", "b*d3eee", "a idi ot", "f. 0--0  l"]
)
def test_viterbi_finds_minimum_cost_path(characters, span):
    def path_cost(path):
        context = SEPARATOR
        total = sum(channel_cost for _, channel_cost in path)
        for character in "".join(output for output, _ in path) + " ":
            context, model_cost = characters.step(context, symbol_of(character))
            total += model_cost
        return total

    best_path = min(itertools.product(*readings(span)), key=path_cost)
    assert Deobfuscator(characters).decode(span) == "".join(
        output for output, _ in best_path
    )


def test_plain_word_fast_path_matches_viterbi(characters):
    fragments = "a", "i", "t", "he", "of", "the", "idi", "ot", "fool"
    spans = [
        " ".join(tokens)
        for count in (2, 4)
        for tokens in itertools.product(fragments, repeat=count)
    ]
    decoder = Deobfuscator(characters)
    assert decoder.restore(pa.array(spans)).to_pylist() == list(
        map(decoder.decode, spans)
    )


def test_short_spans_are_restored_without_scalar_ngram_scoring(characters):
    texts = [
        *(f"the {obfuscated}, of" for obfuscated in OBFUSCATED_INSULTS),
        "is in the",
    ]
    with mock.patch.object(CharacterModel, "step", wraps=characters.step) as step_spy:
        restored = Deobfuscator(characters).restore(pa.array(texts)).to_pylist()
    assert restored == [
        *(f"the {word}, of" for word in OBFUSCATED_INSULTS.values()),
        "is in the",
    ]
    assert step_spy.call_count == 0


@pytest.mark.parametrize("counted", [True, False])
def test_batch_decoding_matches_per_span_decoding(characters, counted):
    """Without n-gram counts, all letters have the same cost, so many paths tie."""
    rng = random.Random(0)
    fragments = [*"adeiotд멍10$!*", "***", "ooooo", "t.-d", "i~/o", "\u200b"]
    sizes = [*rng.choices(range(8), k=1500), *range(20, 70)]
    spans = [f"d1{'e'.join(rng.choices(fragments, k=size))}t" for size in sizes]
    spans += [
        f"{prefix}{mask} {suffix}"
        for prefix in ("id", "fool")
        for mask in ("*", "***", ".")
        for suffix in "at"
    ]
    decoder = Deobfuscator(characters if counted else CharacterModel({}))
    assert decoder.restore(pa.array(spans)).to_pylist() == list(
        map(decoder.decode, spans)
    )


def test_vectorized_ngram_costs_equal_scalar_costs(characters):
    symbols = list(map(ord, " abdefhilnorstuд멍"))
    ngrams = (
        np.array(list(itertools.product(symbols, repeat=4)), ">u2")
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
    expected = [
        characters.step(*divmod(ngram, 1 << 16))[1] for ngram in ngrams.tolist()
    ]
    vectorized_model = characters.as_arrays()
    assert vectorized_model.costs(ngrams).tolist() == expected
    assert vectorized_model.costs(ngrams[::-1]).tolist() == expected[::-1]


def test_conditional_probabilities_sum_to_one(characters):
    context, _ = characters.step(SEPARATOR, ord("t"))
    assert sum(
        math.exp(-characters.step(context, symbol)[1]) for symbol in range(256)
    ) == pytest.approx(1)


def test_detects_trailing_insults_in_obfuscated_and_long_texts(spark, classifier):
    toxic = [
        *(f"{generate_prose(600)} {obfuscated}" for obfuscated in OBFUSCATED_INSULTS),
        f"{generate_prose(601, 100_000)} losers",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_prose(601, 100_000),
        "a " * 5000,
        "a1" * 5000,
        "x",
        "x",
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in toxic + clean])
    )
    scored = classifier.score(docs).collect()
    assert len(scored) == len(toxic + clean) and all(
        carries_clashing_columns(row, "score") for row in scored
    )
    assert all(
        0.7 <= row.score <= 1 if row.text in toxic else 0 <= row.score < 0.3
        for row in scored
    )


def test_restores_low_resource_languages_when_model_exceeds_max_grams(spark, corpus):
    multilingual_corpus = corpus.union(
        documents(spark, [(200, "ты дурак и 멍청이들아 바보 " * 5)])
    )
    texts = [
        "д.у.р.а.к",
        "멍.청.이.들.아",
        "д.у.р.а.к",
        generate_prose(500),
        *OBFUSCATED_INSULTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    join_result, in_memory_result = (
        sorted(deobfuscate(docs, model).collect())
        for model in (
            CharacterModel.count(multilingual_corpus, max_grams=20),
            CharacterModel.count(multilingual_corpus),
        )
    )
    assert [row.restored for row in join_result[:2]] == ["дурак", "멍청이들아"]
    assert join_result == in_memory_result


def test_empty_training_set_yields_zero_scores(spark):
    classifier = ToxicityClassifier.fit(
        documents(spark, []), spark.createDataFrame([], "doc_id LONG, label INT")
    )
    assert classifier.score(documents(spark, [])).isEmpty()
    assert classifier.score(documents(spark, [(1, "1d10t")])).first().score == 0


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, medium_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.7
