"""Tests that streaming jobs match batch results regardless of arrival order, batching or restarts."""

import os
import uuid
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.columns import RECORD_COLUMNS, REQUIRED_COLUMNS
from airledger.plans.publishing import Destination
from airledger.sources.catalog import read_catalog_table
from airledger.streaming import announcements, bursts, flights
from airledger.streaming.arrival import rebuild_on_arrival, refresh_on_arrival
from airledger.streaming.jobs import StreamJob, read_table_stream
from tests.stops import stop_after_commit, stop_before_commit, unreadable
from tests.tables import (
    make_arrow_table,
    at,
    csv_text,
    make_flight,
    make_notice,
    write_feed,
    write_file,
)
from tests.work import count_rows_read

JOBS = {
    "plans/route_summary": (
        ["flights"],
        flights.start_route_summary,
        flights.read_route_summary,
    ),
    "streaming/named_flights": (
        ["flights"],
        flights.start_named_flights,
        flights.read_named_flights,
    ),
    "streaming/distinct_records": (
        ["flights"],
        flights.start_first_sightings,
        flights.read_first_sightings,
    ),
    "streaming/airport_alerts": (
        ["flights"],
        flights.start_airport_alerts,
        flights.read_airport_alerts,
    ),
    "streaming/upload_bursts": (
        ["upload_events"],
        bursts.start_bursts,
        bursts.read_bursts,
    ),
    "streaming/unannounced_deliveries": (
        ["flights", "upload_events"],
        announcements.start_unannounced,
        announcements.read_unannounced,
    ),
}


class StreamingHarness:
    """Run one of ``JOBS`` against temporary landing folders."""

    def __init__(self, spark, folder, name, *arguments):
        self.spark = spark
        self.folder = folder
        self.arguments = arguments
        self.tables, self._start, self._read = JOBS[name]
        self.job = StreamJob(str(folder / "job"))
        for table in self.tables:
            (folder / f"{table}.parquet").mkdir()

    def land(self, table, rows):
        rows = make_arrow_table(table, rows) if isinstance(rows, list) else rows
        pq.write_table(
            rows, self.folder / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet"
        )

    def drain(self):
        streams = (
            read_table_stream(self.spark, str(self.folder), table, 1)
            for table in self.tables
        )
        self._start(*streams, *self.arguments, self.job).awaitTermination()
        return self._read(self.spark, self.job)

    def after(self, table, rows):
        self.land(table, rows)
        return sorted(
            map(tuple, (row.values() for row in self.drain().toArrow().to_pylist()))
        )


def uncommit_last_batch(job):
    """Delete the latest checkpoint commit to simulate a crash just before a micro-batch completes."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]") if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_late_arriving_rows_trigger_and_retract_alerts(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "streaming/airport_alerts")
    delayed_flight = make_flight(fl_date="2024-01-03", dep_delay=60)
    on_time_flight = make_flight(fl_date="2024-01-03")
    assert (
        harness.after(
            "flights",
            [delayed_flight] * 3 + [on_time_flight, make_flight(fl_date="2099-12-31")],
        )
        == []
    )
    alerts = harness.after("flights", [on_time_flight])
    assert (len(alerts), alerts[0]) == (7, ("AAA", date(2023, 12, 28), 5, 40))
    assert harness.after("flights", [on_time_flight] * 5) == []


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_late_upload_event_merges_bursts_across_month_boundary(spark, tmp_path, stop):
    harness = StreamingHarness(spark, tmp_path, "streaming/upload_bursts")
    event_times = [
        "2024-01-31 23:30",
        "2024-01-31 23:45",
        "2024-02-01 00:15",
        "2024-02-01 00:30:01",
    ]
    assert (
        len(
            harness.after(
                "upload_events",
                [
                    make_notice(event_id, event_time)
                    for event_id, event_time in enumerate(event_times)
                ],
            )
        )
        == 3
    )
    with stop():
        harness.after(
            "upload_events", [make_notice(9, "2024-02-01 00:00", "raw/a/y.csv")]
        )
    assert harness.after(
        "upload_events",
        [make_notice(0, event_times[0]), make_notice(10, "2030-01-01", "raw/a/")],
    ) == [
        ("raw/a/", at(event_times[0]), at(event_times[2]), 4, 2, 40),
        ("raw/a/", at(event_times[3]), at(event_times[3]), 1, 1, 10),
    ]


def test_upload_event_batch_reads_only_affected_month_partitions(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "streaming/upload_bursts")
    harness.after(
        "upload_events",
        [make_notice(month, f"2024-0{month}-15") for month in (1, 2, 3)],
    )
    with unreadable(tmp_path.glob("job/**/period=202402/*.parquet")):
        harness.land(
            "upload_events",
            [make_notice(4, "2024-01-15 00:15"), make_notice(5, "2024-03-15 00:16")],
        )
        harness.drain()
    assert [row[3] for row in harness.after("upload_events", [])] == [2, 1, 1, 1]


def test_deduplication_reads_only_affected_partitions_without_state_store(
    spark, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, "streaming/distinct_records")
    first_batch = [
        make_flight(fl_date=day) for day in ("2024-01-05", "2024-01-06", "soon")
    ]
    harness.after("flights", first_batch)
    with unreadable(tmp_path.glob("job/table/period=20240106/*.parquet")):
        harness.land(
            "flights", [first_batch[0], first_batch[2], make_flight(dep_delay="0.0")]
        )
        harness.drain()
    assert len(harness.after("flights", first_batch)) == 4
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_deduplication_reads_batch_twice_and_existing_records_once(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "streaming/distinct_records")
    harness.after("flights", [make_flight(fl_num=fl_num) for fl_num in range(1000)])
    harness.land("flights", [make_flight(fl_num=fl_num) for fl_num in range(500, 1500)])
    assert 3000 <= count_rows_read(spark, tmp_path / "log", harness.drain) < 3100
    assert harness.drain().count() == 1500


def test_deduplication_treats_null_and_empty_strings_as_equal(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, "streaming/distinct_records")
    null_row, empty_row = (
        make_flight(**dict.fromkeys(RECORD_COLUMNS, value)) for value in (None, "")
    )
    assert harness.after("flights", []) == []
    assert harness.after("flights", [null_row, null_row, empty_row]) == [
        (None,) * len(RECORD_COLUMNS)
    ]
    harness.land(
        "flights",
        [
            empty_row,
            make_flight(origin=None),
            make_flight(origin=""),
            make_flight(origin=" "),
        ],
    )
    assert harness.drain().count() == 3


@pytest.mark.parametrize("stop", [stop_before_commit, stop_after_commit])
def test_upload_event_matches_delivery_regardless_of_processing_order(
    spark, tmp_path, stop
):
    harness = StreamingHarness(spark, tmp_path, "streaming/unannounced_deliveries")
    landed_at = at("2024-02-01")
    assert (
        harness.after(
            "upload_events",
            [
                make_notice(1, "2024-01-31 23:45", file_id=1),
                make_notice(2, "2030-01-01"),
            ],
        )
        == []
    )
    with stop():
        harness.after(
            "flights",
            [
                make_flight(file_id=file_id, landed_at=landed_at)
                for file_id in (1, 2, 2, 3)
            ],
        )
    assert harness.after("flights", []) == [(2, landed_at, 2), (3, landed_at, 1)]
    upload_events = [
        make_notice(3, "2024-02-01 00:15:00.000001", file_id=2),
        make_notice(4, "2024-02-01 00:15", file_id=3),
    ]
    assert harness.after("upload_events", upload_events) == [(2, landed_at, 2)]


@pytest.mark.parametrize("start", [refresh_on_arrival, rebuild_on_arrival])
def test_each_file_arrival_refreshes_both_tables(spark, tmp_path, database, start):
    feed = write_feed(tmp_path, {"a.csv": csv_text([make_flight(dep_delay=10)])})
    destination = Destination(str(tmp_path / "gold"), database)
    job = StreamJob(str(tmp_path / "job"))

    def run_and_get_metrics():
        start(spark, feed, destination, job).awaitTermination()
        tables = (
            read_catalog_table(spark, name, database)
            for name in ("customers", "airline")
        )
        (metrics,) = {
            row
            for table in tables
            for row in table.select("total_flights", "avg_dep_delay").collect()
        }
        return metrics

    assert run_and_get_metrics() == (1, 10)
    published_paths = set(tmp_path.glob("gold/**/*"))
    assert run_and_get_metrics() == (1, 10)
    assert set(tmp_path.glob("gold/**/*")) == published_paths
    reversed_header = REQUIRED_COLUMNS[::-1]
    backdated_file = write_file(
        tmp_path / "raw" / "old [1] 5%+é" / "x" / "b c.csv",
        csv_text([make_flight(dep_delay=30)], reversed_header),
    )
    os.utime(backdated_file, (0, 10**6))
    write_file(
        tmp_path / "raw" / "_late" / "c.csv", csv_text([make_flight(dep_delay=20)])
    )
    assert run_and_get_metrics() == (3, 20)
    uncommit_last_batch(job)
    assert run_and_get_metrics() == (3, 20)


def test_running_job_picks_up_new_files(spark, tmp_path, database):
    feed = write_feed(tmp_path, {"empty.csv": "", "blank.csv": "\r\n"})
    destination = Destination(str(tmp_path / "gold"), database)
    query = refresh_on_arrival(
        spark, feed, destination, StreamJob(str(tmp_path / "job"), "200 milliseconds")
    )
    try:
        query.processAllAvailable()
        for file_number in (1, 2):
            staged_file = Path(
                write_file(tmp_path / "draft.csv", csv_text([make_flight()]))
            )
            staged_file.rename(tmp_path / "raw" / f"{file_number}.csv")
            query.processAllAvailable()
            assert (
                read_catalog_table(spark, "airline", database).first().total_flights
                == file_number
            )
    finally:
        query.stop()
