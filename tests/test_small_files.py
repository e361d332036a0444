"""Tests for reading a feed of many small files."""

from airledger.sources.csv_files import list_delivered_files, scan_mixed_flights
from tests.tables import csv_text, make_flight, write_file


def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(40 * num_cores):
        write_file(tmp_path / f"{i}.csv", csv_text([make_flight(dep_delay=i)]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    flights_df = scan_mixed_flights(
        session, list_delivered_files(session, str(tmp_path))
    )
    assert flights_df.rdd.getNumPartitions() == num_cores
    assert sorted(int(row.dep_delay) for row in flights_df.collect()) == list(
        range(40 * num_cores)
    )
