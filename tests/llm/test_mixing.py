"""Tests for source mixing by entropy balancing."""

import math
import random

import pytest

from airledger.llm.mixing import mix, plan_mix
from airledger.llm.queries import source_mix, assign_source_weights
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    carries_clashing_columns,
    has_python_evaluation,
    add_conflicting_columns,
)


def make_corpus(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size or None, None, source, None)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def make_weights(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source STRING, weight INT")


def assert_near_targets(plan, max_copies):
    assert (plan.taken == plan.copies * plan["size"]).all() and plan.copies.between(
        0, max_copies
    ).all()
    for _, source_plan in plan.groupby("source", dropna=False):
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max() / 2 + 0.25
        )
        assert (source_plan.source_size == source_plan["size"].sum()).all()


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # In code point order the weights are B 3, a 1, é 2 and null 3. B hits its cap immediately; null hits its cap
    # only after B's excess is redistributed.
    docs = make_corpus(
        spark, {"a": [10] * 50, "B": [10] * 2, "é": [10] * 78 + [0], None: [10] * 50}
    )
    plan = plan_mix(docs, assign_source_weights(docs), volume=1.5).toPandas()
    targets = dict(zip(plan.source, plan.target))
    assert targets == pytest.approx({"B": 40, None: 1000, "a": 1660 / 3, "é": 3320 / 3})
    assert_near_targets(plan, 2)


def test_weights_are_assigned_round_robin_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*sorted(f"site{number}" for number in range(500)), None]
    weights = assign_source_weights(
        make_corpus(session, dict.fromkeys(reversed(names), [1, 1]))
    )
    assert dict(weights.collect()) == {
        name: (3, 1, 2)[index % 3] for index, name in enumerate(names)
    }


def test_rates_are_exponential_in_size_and_meet_targets_regardless_of_partitioning(
    spark, foreign_spark
):
    rng = random.Random(1)
    sizes = {
        source: [int(rng.lognormvariate(3, 1.2)) + 1 for _ in range(300)]
        for source in ("down", "up", "none")
    }
    sizes["up"].append(5000)
    plans = [
        plan_mix(
            make_corpus(session, sizes),
            make_weights(session, down=1, up=9, absent=5),
            volume=1.2,
            max_copies=3,
        )
        for session in (spark, foreign_spark)
    ]
    assert not has_python_evaluation(plans[0])
    plan, rerun = (df.orderBy("doc_id").toPandas() for df in plans)
    assert plan.copies.tolist() == rerun.copies.tolist()
    assert ((plan.copies - plan.rate).abs() < 1).all()
    assert_near_targets(plan, 3)
    assert not plan[plan.source == "none"].copies.any()
    for _, source_plan in plan[plan.source != "none"].groupby("source"):
        assert (source_plan.rate * source_plan["size"]).sum() == pytest.approx(
            source_plan.target.iloc[0], abs=0.25
        )
        tilts = [
            math.log(rate) / size
            for rate, size in zip(source_plan.rate, source_plan["size"])
            if rate < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))


def test_mix_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 50_000, "x"),
        (2, None, "x"),
        (3, "d", "y"),
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
        DOCUMENTS_SCHEMA,
    )
    mixed = (
        mix(add_conflicting_columns(docs), make_weights(spark, x=1, y=None), volume=9)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in mixed] == [None, None, 1, 1, 1, 1]
    assert all(map(carries_clashing_columns, mixed))


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}], ids=["no rows", "no words"])
def test_empty_corpus_has_zero_targets(spark, sizes):
    docs = make_corpus(spark, sizes)
    plan = plan_mix(docs, assign_source_weights(docs)).collect()
    assert [(row.target, row.taken) for row in plan] == [(0, 0)] * len(
        sizes.get("a", [])
    )


def test_query_meets_targets_on_sample_documents(spark, medium_dir):
    plan = source_mix(spark, medium_dir).toPandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert_near_targets(plan, 2)
