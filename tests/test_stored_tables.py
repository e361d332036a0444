"""Tests for in-place table merges, backfills and upserts, including replays and failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from airledger.plans.backfill import backfill, overwrite_summary, get_summary_table
from airledger.plans.corrections import CurrentFlightsTable
from airledger.plans.incremental import RouteTotals
from airledger.rules import Rules, Weights
from airledger.sources.listing import InputError
from airledger.sources.period_table import list_superseded_folders
from airledger.sources.scratch import Scratch
from airledger.sources.tables import read_table
from airledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.stops import stop_before_commit, unreadable
from tests.tables import at, make_flight, raw_flights, write_tables
from tests.work import count_rows_read, count_rows_shuffled

JANUARY_FLIGHT = make_flight(file_id=1, fl_date="2024-01-05", dep_delay=10)
FEBRUARY_FLIGHT = make_flight(file_id=2, fl_date=" 2024-02-05", dep_delay=20)
LATE_JANUARY_FLIGHT = make_flight(
    file_id=3, fl_date="2024-01-05", dep_delay=30, landed_at=at("2024-06-01")
)


def make_overlapping_batches(raw_df):
    """Yield three batches of deliveries: the newest, the oldest, then one that overlaps both."""
    landed_at = col("landed_at")
    yield raw_df.filter(landed_at >= at("2024-07-01"))
    yield raw_df.filter(landed_at < at("2023-07-01"))
    yield raw_df.filter(landed_at.between(at("2023-02-01"), at("2024-10-01")))


def test_merge_is_idempotent_after_failure_or_replay(spark, tmp_path):
    def merge_rows(*rows):
        route_totals = RouteTotals(spark, str(tmp_path))
        route_totals.add_deliveries(raw_flights(spark, list(rows)))
        return route_totals

    merge_rows(JANUARY_FLIGHT, FEBRUARY_FLIGHT)
    with stop_before_commit():
        merge_rows(LATE_JANUARY_FLIGHT)
    for _ in range(2):
        merged_totals = merge_rows(LATE_JANUARY_FLIGHT)
        metrics_df = merged_totals.summary().select(
            "month", "total_flights", "avg_dep_delay"
        )
        assert sorted(metrics_df.collect()) == [(1, 2, 20), (2, 1, 20)]
        assert sorted(
            merged_totals.last_added().select("month", "added_flights").collect()
        ) == [(1, 1), (2, 0)]
    assert merge_rows().last_added().filter("added_flights > 0").isEmpty()


def test_route_totals_reject_rule_changes_but_allow_weight_changes(spark, tmp_path):
    RouteTotals(spark, str(tmp_path))
    RouteTotals(spark, str(tmp_path), Rules(15.0, weights=Weights(weather=1)))
    with pytest.raises(ValueError, match="other rules"):
        RouteTotals(spark, str(tmp_path), Rules(on_time_minutes=5))


def test_upsert_order_does_not_affect_flights_or_rejects(spark, tmp_path, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "flights")
    for batch_df in make_overlapping_batches(raw_df):
        with stop_before_commit():
            CurrentFlightsTable(spark, str(tmp_path)).upsert(batch_df)
        CurrentFlightsTable(spark, str(tmp_path)).upsert(batch_df)
    table = CurrentFlightsTable(spark, str(tmp_path))
    table.upsert(raw_df)
    assert_same_rows(
        table.read(),
        run_sql(load_statement("plans/upsert_flight_corrections"), awkward_dir),
    )
    assert (
        table.read().groupBy().sum("rows_received").first()[0] + table.rejects().count()
        == raw_df.count()
    )
    assert table.rejects().exceptAll(raw_df).isEmpty()


def test_upsert_of_late_row_reads_and_rewrites_only_its_partition(spark, tmp_path):
    table = CurrentFlightsTable(spark, str(tmp_path))
    table.upsert(
        raw_flights(
            spark,
            [JANUARY_FLIGHT, make_flight(fl_num=2), make_flight(fl_date="2024-01-06")],
        )
    )
    with unreadable(tmp_path.glob("data/*/period=20240106/*.parquet")):
        table.upsert(raw_flights(spark, [LATE_JANUARY_FLIGHT]))
    assert [
        Path(folder).name for folder in list_superseded_folders(spark, str(tmp_path))
    ] == ["period=20240105"]
    assert sorted(table.read().select("dep_delay", "rows_received").collect()) == [
        (0, 1),
        (0, 1),
        (30, 2),
    ]


def test_upsert_shuffles_existing_and_new_flights_once(
    foreign_spark, tmp_path, monkeypatch, capsys
):
    table = CurrentFlightsTable(foreign_spark, str(tmp_path))
    late_df = raw_flights(foreign_spark, [LATE_JANUARY_FLIGHT])
    table.upsert(raw_flights(foreign_spark, [JANUARY_FLIGHT, make_flight(fl_num=2)]))
    original_write_getter = type(late_df).write.fget

    def explain_and_get_writer(df):
        if "rows_received" in df.columns:
            df.explain()
        return original_write_getter(df)

    monkeypatch.setattr(type(late_df), "write", property(explain_and_get_writer))
    table.upsert(late_df)
    plans = capsys.readouterr().out
    assert (plans.count("Physical Plan"), plans.count("- Exchange")) == (1, 1)
    assert sorted(table.read().select("dep_delay", "rows_received").collect()) == [
        (0, 1),
        (30, 2),
    ]


def test_upsert_reads_new_rows_three_times_and_existing_rows_once(spark, tmp_path):
    def make_delivery(file_id, flight_numbers):
        rows = [
            make_flight(file_id=file_id, fl_num=fl_num) for fl_num in flight_numbers
        ]
        return read_table(
            spark, write_tables(tmp_path / str(file_id), flights=rows), "flights"
        )

    table = CurrentFlightsTable(spark, str(tmp_path / "current"))
    late_df = make_delivery(2, range(500, 1500))
    table.upsert(make_delivery(1, range(1000)))
    assert (
        4000
        <= count_rows_read(spark, tmp_path / "log", lambda: table.upsert(late_df))
        < 4100
    )
    assert dict(table.read().groupBy("rows_received").count().collect()) == {
        1: 1000,
        2: 500,
    }


def test_upsert_handles_empty_and_all_rejected_batches_duplicates_and_extreme_dates(
    foreign_spark, tmp_path
):
    table = CurrentFlightsTable(foreign_spark, str(tmp_path / "current"))
    missing_key_rows = [
        make_flight(file_id=4, origin=None),
        make_flight(file_id=4, fl_num=""),
        make_flight(file_id=4, fl_date=None),
    ]
    extreme_date_rows = [
        make_flight(file_id=5, fl_date="0000-01-01", dep_delay=None)
    ] * 2
    for batch_index, rows in enumerate(
        [[], [JANUARY_FLIGHT], [], missing_key_rows * 2, extreme_date_rows]
    ):
        data_dir = write_tables(tmp_path / str(batch_index), flights=rows)
        table.upsert(read_table(foreign_spark, data_dir, "flights"))
    table.upsert(raw_flights(foreign_spark, []))
    table.upsert_landed(data_dir)
    assert dict(table.read().select("dep_delay", "rows_received").collect()) == {
        10: 1,
        None: 2,
    }
    assert table.rejects().count() == 6
    assert list_superseded_folders(foreign_spark, str(tmp_path / "current")) == []


def test_upsert_detects_modified_delivery_in_replayed_batch(spark, tmp_path):
    table = CurrentFlightsTable(spark, str(tmp_path))
    rows = [make_flight(file_id=file_id) for file_id in range(9)]
    table.upsert(raw_flights(spark, rows))
    with pytest.raises(InputError, match="file 4 "):
        table.upsert(raw_flights(spark, [*rows, rows[4]]))


def test_upsert_skips_ledger_join_for_newer_deliveries(foreign_spark, tmp_path):
    table = CurrentFlightsTable(foreign_spark, str(tmp_path / "current"))
    late_df = raw_flights(foreign_spark, [LATE_JANUARY_FLIGHT])
    table.upsert(
        raw_flights(
            foreign_spark, [make_flight(file_id=file_id) for file_id in range(1000)]
        )
    )
    assert (
        count_rows_shuffled(
            foreign_spark, tmp_path / "log", lambda: table.upsert(late_df)
        )
        < 100
    )
    assert table.read().select("dep_delay", "rows_received").collect() == [(30, 1001)]


def test_upsert_rejects_replayed_delivery_with_different_rows(spark, tmp_path):
    table = CurrentFlightsTable(spark, str(tmp_path))
    table.upsert(raw_flights(spark, [make_flight(dep_delay=None, arr_delay=5)]))
    with pytest.raises(InputError, match="pass each delivery whole"):
        table.upsert(
            raw_flights(
                spark, [make_flight(dep_delay=5, arr_delay=None), FEBRUARY_FLIGHT]
            )
        )
    assert table.read().count() == 1


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    table = get_summary_table(spark, str(tmp_path))
    december_row = make_flight(fl_date="2023-12-31")
    undated_row = make_flight(fl_date="soon")
    overwrite_summary(
        raw_flights(
            spark,
            [
                JANUARY_FLIGHT,
                make_flight(fl_date="2024-03-01"),
                december_row,
                undated_row,
            ],
        ),
        table,
    )
    partitions_before = table.periods()
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    updated_df = raw_flights(
        spark,
        [
            JANUARY_FLIGHT,
            LATE_JANUARY_FLIGHT,
            FEBRUARY_FLIGHT,
            december_row,
            december_row,
            undated_row,
            undated_row,
        ],
    )
    for _ in range(2):
        backfill(updated_df, table, 202401, 202403)
        reloaded_table = get_summary_table(spark, str(tmp_path))
        assert dict(
            reloaded_table.read().select("month", "total_flights").collect()
        ) == {12: 1, 1: 2, 2: 1, None: 1}
    assert reloaded_table.periods()[202312] == partitions_before[202312]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert {partitions_before[202401], partitions_before[202403]} < set(
        list_superseded_folders(spark, str(tmp_path))
    )
    assert not set(list_superseded_folders(spark, str(tmp_path))) & set(
        reloaded_table.periods().values()
    )


def test_backfill_crosses_year_boundaries(spark, tmp_path):
    table = get_summary_table(spark, str(tmp_path))
    days = ("2022-11-30", "2022-12-01", "2023-12-31T23:59:59", "2024-01-01")
    backfill(
        raw_flights(spark, [make_flight(fl_date=day) for day in days]),
        table,
        202212,
        202312,
    )
    assert list(table.periods()) == [202212, 202312]


@pytest.mark.parametrize("months", [(202403, 202401), (202401, 202413), (2024, 202401)])
def test_backfill_rejects_invalid_month_range(spark, tmp_path, months):
    with pytest.raises(ValueError):
        backfill(
            raw_flights(spark, [JANUARY_FLIGHT]),
            get_summary_table(spark, str(tmp_path)),
            *months
        )


def test_stale_writer_cannot_overwrite_committed_data(spark, tmp_path):
    first_writer = get_summary_table(spark, str(tmp_path))
    stale_writer = get_summary_table(spark, str(tmp_path))
    overwrite_summary(raw_flights(spark, [JANUARY_FLIGHT]), first_writer)
    with pytest.raises(FileExistsError):
        overwrite_summary(raw_flights(spark, [FEBRUARY_FLIGHT]), stale_writer)
    assert list(get_summary_table(spark, str(tmp_path)).periods()) == [202401]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "theirs").mkdir()
    with Scratch(session) as scratch:
        assert scratch.snapshot(session.range(3)).count() == 3
        assert Path(scratch.location.removeprefix("file:")).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
