"""End-to-end tests for the corpus pipeline."""

import corpus_pipeline
from airledger.llm.frames import stored
from airledger.llm.pieces import decode
from airledger.llm.queries import load_production_model
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    carries_clashing_columns,
    generate_prose,
    add_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark):
    clean = {doc_id: generate_prose(doc_id, 200) for doc_id in range(30)}
    injected = {
        40: generate_prose(40).upper(),
        41: clean[1],
        42: clean[2] + " One more line.",
        **dict(enumerate(EDGE_CASE_TEXTS, 50)),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in (clean | injected).items()
    ]
    docs = input_docs = add_conflicting_columns(
        spark.createDataFrame([*rows, rows[5]], DOCUMENTS_SCHEMA)
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(spark, docs, "unused"))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["quality_rules"] == sorted([*clean, 5, 41, 42])
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 30), 41, 42]
    assert ids_by_stage["near_dedup"] == [0, *range(2, 30), 41]
    assert ids_by_stage["mix_sources"] == ids_by_stage["tokenise"]
    # The word budget equals 45 documents. Source a is capped at twice its 10 documents; b and null split the rest 1:2.
    assert dict(docs.groupBy("source").count().collect()) == {"a": 20, "b": 8, None: 17}
    for row in decode(docs, load_production_model(spark)).collect():
        assert row.text == (clean | injected)[row.doc_id] and carries_clashing_columns(
            row, "token_ids"
        )


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
