"""Tests that rows partitioned by day are aggregated in bounded-size tasks, regardless of partition size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.operators import sizing
from airledger.operators.periods import reduce_by_period
from airledger.sources.parquet import count_rows_by_period
from airledger.sources.scratch import Scratch
from airledger.streaming.flights import read_first_sightings, start_first_sightings
from airledger.streaming.jobs import StreamJob, read_table_stream
from tests.tables import make_arrow_table, make_flight


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)


def count_rows_per_file(directory):
    return [
        pq.read_metadata(file).num_rows
        for file in directory.rglob("period=*/*.parquet")
    ]


def test_large_single_day_batch_is_written_by_multiple_small_tasks(spark, tmp_path):
    (tmp_path / "flights.parquet").mkdir()
    rows = [make_flight(fl_num=index % 800) for index in range(1000)]
    pq.write_table(
        make_arrow_table("flights", rows), tmp_path / "flights.parquet" / "a.parquet"
    )
    job = StreamJob(str(tmp_path / "job"))
    start_first_sightings(
        read_table_stream(spark, str(tmp_path), "flights"), job
    ).awaitTermination()
    assert sorted(
        int(row.fl_num) for row in read_first_sightings(spark, job).collect()
    ) == list(range(800))
    assert max(count_rows_per_file(tmp_path / "job")) <= 100


@pytest.mark.parametrize(("records", "copied"), [(100, False), (1000, True)])
def test_batch_is_materialized_only_when_input_partitions_are_large(
    spark, tmp_path, monkeypatch, records, copied
):
    original_snapshot = Scratch.snapshot
    snapshot_columns = []

    def record_snapshot(scratch, df, **options):
        snapshot_columns.extend(df.columns)
        return original_snapshot(scratch, df, **options)

    monkeypatch.setattr(Scratch, "snapshot", record_snapshot)
    (tmp_path / "flights.parquet").mkdir()
    rows = [make_flight(fl_num=index) for index in range(records)]
    pq.write_table(
        make_arrow_table("flights", rows), tmp_path / "flights.parquet" / "a.parquet"
    )
    job = StreamJob(str(tmp_path / "job"))
    start_first_sightings(
        read_table_stream(spark, str(tmp_path), "flights"), job
    ).awaitTermination()
    assert ("fl_num" in snapshot_columns, read_first_sightings(spark, job).count()) == (
        copied,
        records,
    )


def test_counts_rows_by_period_across_versions(spark, tmp_path):
    root = f"{tmp_path}/old [1] 5%"
    for version, row_count in enumerate((5, 8)):
        df = spark.range(row_count).selectExpr("id", "int(id % 2 - 1) AS period")
        df.write.partitionBy("period").parquet(f"{root}/{version}")
    assert count_rows_by_period(
        spark, root, [f"{root}/0/period=-1", f"{root}/1/period=0"]
    ) == {-1: 3, 0: 4}
    assert count_rows_by_period(spark, root, []) == {}


@pytest.mark.parametrize(("key", "shuffles"), [("id", 1), ("if(id < 600, 0, id)", 2)])
def test_pre_aggregates_before_repartitioning_only_for_skewed_keys(
    spark, capsys, key, shuffles
):
    df = spark.range(900).selectExpr(
        "int(id % 3) AS period", f"{key} AS key", "id AS value"
    )
    reduced_df = reduce_by_period(df, ["key"], F.sum("value").alias("value"))
    reduced_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == shuffles
    assert sorted(reduced_df.collect()) == sorted(
        df.groupBy("period", "key").sum("value").collect()
    )
