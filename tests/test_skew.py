"""Tests for code paths that only run on large or skewed data."""

import pytest
from pyspark.sql import functions as F

from airledger.operators import quantiles
from airledger.operators.joins import BROADCAST_THRESHOLD_KEY, join_groups
from airledger.quality import queries as quality
from airledger.reports import queries as reports
from airledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (reports.route_delay_percentiles, "reports/route_delay_percentiles"),
        (quality.air_time_outliers, "quality/air_time_outliers"),
        (quality.delivery_lag, "quality/delivery_lag"),
    ],
)
def test_percentile_queries_match_reference_sql_with_large_and_small_groups(
    spark, awkward_dir, monkeypatch, query, name
):
    monkeypatch.setattr(quantiles, "TASK_VALUES", 3)
    assert_same_rows(
        query(spark, awkward_dir), run_sql(load_statement(name), awkward_dir)
    )


def test_percentiles_are_exact_for_large_group_of_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "TASK_VALUES", 100)
    values = sorted(
        [1 / n**3 for n in range(1, 19_999)] + [float("-inf"), float("inf")]
    )
    df = spark.createDataFrame(
        [(None, value) for value in values], "key STRING, value DOUBLE"
    )
    counts_df = quantiles.value_counts(df, "key", "value")
    percentiles_df = quantiles.with_percentiles(
        counts_df, ["key"], "value", {"low": 1, "middle": 50, "top": 100}
    )
    assert percentiles_df.select("low", "middle", "top").distinct().collect() == [
        (values[199], values[9999], values[-1])
    ]


def test_skew_join_splits_hot_key_when_right_side_is_too_large_to_broadcast(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS record"
    )
    joined_df = join_groups(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key", "record").agg(F.max("count"))
    assert len(aggregated_df.collect()) == 90_000
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out
