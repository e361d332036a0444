"""Tests for quality rule metrics and filtering decisions."""

import math
import random
import re
from collections import Counter

import pytest

from airledger.llm.quality_rules import (
    QualityRules,
    LanguageReference,
    drop_low_quality,
    evaluate_quality,
    fit_references,
)
from airledger.llm.queries import quality_verdicts
from airledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    documents,
    generate_prose,
    has_python_evaluation,
    add_conflicting_columns,
    words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    find_words = re.compile("[^\x20\x09-\x0d]+").findall
    tokens = find_words(text)
    lines = [line for line in text.split("\n") if find_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def jensen_shannon_distance(p, q):
    return math.sqrt(
        sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x)
        / 2
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repeated_phrase = "a b c d e x a b c d e "
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\r\nx\nx\n \n \n",
        generate_prose(1, 30_000) + " " + generate_prose(1, 100),
    ]
    texts += [repeated_phrase + " ".join(map(str, range(count))) for count in (38, 39)]
    texts += [
        "".join(
            rng.choices(
                ["a ", "b ", "\n", "#", "\xa0", "\t", "🙂"], [9, 9, 4, 1, 1, 1, 1], k=n
            )
        )
        for n in range(90)
    ]
    evaluated = evaluate_quality(documents(spark, enumerate(texts)), references={})
    assert list(
        map(tuple, evaluated.orderBy("doc_id").select(*BASE_METRIC_COLUMNS).collect())
    ) == [compute_base_metrics(t or "") for t in texts]


def test_distances_use_nearest_reference_and_are_null_below_min_length(spark):
    near_ref = LanguageReference(
        [0.6, 0.2, 0.1, 0.05, 0.05, 0.0, 0.0], {"the": 0.2, "of": 0.1}
    )
    far_ref = LanguageReference([0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0], {"der": 0.9})
    docs = documents(spark, [(1, "The cat, 7 (=) " * 20), (2, "The cat")])
    long_doc, short_doc = (
        evaluate_quality(docs, {"en": near_ref, "de": far_ref})
        .orderBy("doc_id")
        .collect()
    )
    assert long_doc.class_distance == pytest.approx(
        jensen_shannon_distance(
            [n / 15 for n in (5, 4, 1, 1, 1, 2, 1)], near_ref.classes
        )
    )
    assert long_doc.word_distance == pytest.approx(
        jensen_shannon_distance([0.25, 0, 0.75], [0.2, 0.1, 0.7])
    )
    assert (short_doc.class_distance, short_doc.word_distance) == (None, None)


def test_references_ignore_outliers_and_include_null_language(spark):
    rows = [("ab ab longword", "en")] * 2 + [
        ("1234", "en"),
        ("Zu", None),
        (None, "fr"),
        (" ", "es"),
    ]
    references = fit_references(
        spark.createDataFrame([(1, *row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    assert references.keys() == {"en", None}
    assert references["en"].classes == pytest.approx(
        [12 / 14, 2 / 14, 0, 0, 0, 0, 0], abs=1e-4
    )
    assert (references["en"].words, references[None].words) == (
        {"ab": 4 / 7},
        {"zu": 1.0},
    )


def test_classifies_characters_across_scripts(spark):
    char_classes = [
        "aéßµªжλ日\u0301",
        " \t\n\r",
        "AÉЖǅ",
        "1²٣",
        ".,。、，",
        "!¿«-",
        "$×\xa0🙂",
    ]
    text = "".join(char_classes)
    frequencies = fit_references(documents(spark, [(1, text)]))["en"].classes
    assert frequencies == pytest.approx(
        [len(chars) / len(text) for chars in char_classes], abs=1e-4
    )


def test_drops_low_quality_text_that_passes_base_rules_and_keeps_prose(spark):
    keywords = " ".join(word for word in words(52, 900) if len(word) > 4)
    low_quality = [
        generate_prose(50).upper(),
        " | ".join(words(51, 120)),
        keywords,
        " ".join(map(str, range(200))),
        None,
    ]
    rows = [
        *((doc_id, generate_prose(doc_id, 15 + 10 * doc_id)) for doc_id in range(30)),
        (0, generate_prose(0, 15)),
        (None, generate_prose(99)),
    ]
    filtered = drop_low_quality(
        add_conflicting_columns(documents(spark, [*rows, *enumerate(low_quality, 50)]))
    )
    assert not has_python_evaluation(filtered)
    actual = filtered.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(map(carries_clashing_columns, actual))


def test_language_outside_shared_references_uses_its_own_reference(spark):
    to_greek = str.maketrans("abdefghiklmnoprstuvw", "αβδεφγηικλμνοπρστυψω")
    rows = [(n, generate_prose(n, 400), f"lang{n}") for n in range(200)]
    rows += [
        (200, generate_prose(200, 300).lower().translate(to_greek), "el"),
        (201, generate_prose(201, 300).upper(), None),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    evaluated = evaluate_quality(docs).select("doc_id", "kept").collect()
    assert sorted(map(tuple, evaluated)) == [(n, True) for n in range(202)]


def generate_keyword_list(seed, count):
    return " ".join([word for word in words(seed, 9 * count) if len(word) == 6][:count])


@pytest.mark.parametrize(
    "other",
    [
        generate_prose(70),
        generate_keyword_list(70, 20),
        generate_keyword_list(70, 6000),
    ],
    ids=len,
)
def test_keyword_lists_at_or_above_min_length_fail_regardless_of_other_languages(
    spark, other
):
    rows = [(n, generate_prose(n, 50 + 10 * n), "en") for n in range(30)]
    rows += [
        (30, other, "xx"),
        (31, generate_keyword_list(71, 50), "en"),
        (32, generate_keyword_list(72, 400), "en"),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    without_class_rule = evaluate_quality(
        docs, rules=QualityRules(max_class_distance=1.0)
    )
    assert {row.doc_id for row in without_class_rule.collect() if not row.kept} == {
        31,
        32,
    }


def test_only_references_with_enough_text_are_shared_across_languages(spark):
    rows = [
        (1, generate_prose(1, 5000), "en", None, None),
        (2, generate_prose(2, 4999), "xx", None, None),
    ]
    references = fit_references(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert {lang: reference.shared for lang, reference in references.items()} == {
        "en": True,
        "xx": False,
    }


def test_empty_input(spark):
    assert evaluate_quality(add_conflicting_columns(documents(spark, []))).isEmpty()


def test_filter_decisions_match_labels_on_sample_documents(spark, medium_dir):
    evaluated = quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    labelled = evaluated.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2
