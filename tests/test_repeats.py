"""Tests for detecting duplicate files and flights."""

import pytest
from pyspark.sql.functions import lit

from airledger.quality import repeats
from airledger.quality.repeats import (
    record_hash,
    repeated_flights,
    find_duplicate_files,
)
from tests.tables import at, make_flight, raw_flights, typed_flights


def colliding_at_first(seed):
    return lit(0).cast("bigint") if seed == 0 else record_hash(seed)


@pytest.mark.parametrize("hash_record", [record_hash, colliding_at_first])
def test_files_are_compared_as_record_multisets_despite_hash_collisions(
    spark, hash_record
):
    flight_a = make_flight(origin=None)
    flight_b = make_flight(dep_delay="15")
    records_by_file = {
        1: [flight_a, flight_b, flight_a],
        2: [flight_b, flight_a, make_flight(origin="")],
        3: [flight_a, flight_a, flight_b],
        4: [flight_a, flight_b, flight_b],
        5: [flight_a, flight_a, make_flight(dep_delay="15.0")],
        6: [flight_b, flight_a, make_flight(origin="BBB", dest=None)],
    }
    rows = [
        row
        | {
            "file_id": file_id,
            "landed_at": at("2024-01-01" if file_id in (2, 3) else "2024-02-01"),
        }
        for file_id, records in records_by_file.items()
        for row in records
    ]
    assert sorted(
        find_duplicate_files(raw_flights(spark, rows), hash_record).collect()
    ) == [(1, 2, 3), (3, 2, 3)]


def test_avoids_sort_merge_join_when_duplicates_exceed_broadcast_threshold(
    foreign_spark, capsys
):
    duplicates_df = repeated_flights(
        typed_flights(
            foreign_spark,
            [make_flight(), make_flight(arr_delay=16), make_flight(fl_num=2)],
        )
    )
    duplicates_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [row[5:] for row in duplicates_df.collect()] == [(2, 1, 2, True)]


def test_saturated_filter_does_not_affect_duplicate_detection(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_FILTER_WORDS", 1)
    duplicates_df = repeated_flights(
        typed_flights(spark, [make_flight(fl_num=i % 200) for i in range(300)])
    )
    assert sorted(
        (int(row.fl_num), row.rows_received) for row in duplicates_df.collect()
    ) == [(n, 2) for n in range(100)]
