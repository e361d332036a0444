"""Tests that incremental jobs neither reread processed files nor rewrite unchanged monthly partitions."""

from pathlib import Path

import pytest

from airledger.columns import RECORD_COLUMNS, REQUIRED_COLUMNS
from airledger.plans.corrections import CurrentFlightsTable
from airledger.plans.gold import build_airline
from airledger.plans.incremental import RouteTotals
from airledger.plans.ingestion import IngestionStore
from airledger.plans.landing import land
from airledger.plans.publishing import Destination
from airledger.plans.refresh import refresh
from airledger.sources.catalog import read_catalog_table
from airledger.sources.listing import InputError
from airledger.sources.tables import read_lookups
from tests.compare import assert_same_rows
from tests.stops import stop_before_commit, unreadable
from tests.tables import csv_text, make_flight, write_feed, write_file

INITIAL_FILES = {
    "a.csv": csv_text(
        [make_flight(), make_flight(fl_date="2024-02-01")], RECORD_COLUMNS
    ),
    "blank.csv": "\n",
    "_nothing.csv": "",
}
LATE_ARRIVING_CSV = csv_text(
    [make_flight(dep_delay=30, note="two\nlines"), make_flight(fl_date="soon")],
    ("note", *RECORD_COLUMNS[::-1]),
)


@pytest.fixture
def feed(tmp_path):
    return write_feed(tmp_path, INITIAL_FILES)


@pytest.fixture
def destination(tmp_path, database):
    return Destination(str(tmp_path / "gold"), database)


def published_flights(spark, destination):
    tables = (
        read_catalog_table(spark, name, destination.database)
        for name in ("customers", "airline")
    )
    return [table.groupBy().sum("total_flights").first()[0] for table in tables]


def assert_matches_full_rebuild(spark, feed, destination):
    expected_df = build_airline(feed.flights(spark), feed.lookups(spark))
    assert_same_rows(
        read_catalog_table(spark, "airline", destination.database), expected_df
    )


def test_ingests_new_files_exactly_once_and_recovers_from_failures(
    spark, tmp_path, feed, destination
):
    def run_ingestion(**options):
        report_df = IngestionStore(spark, str(tmp_path / "store")).run(
            feed, destination, **options
        )
        return {row.month: row[2:] for row in report_df.collect()}

    def raise_timeout(table):
        raise TimeoutError

    assert run_ingestion() == {1: (1, 1, 1, 1, 163.5), 2: (1, 1, 1, 1, 163.5)}
    february_files = set(tmp_path.glob("gold/*/period=202402/*.parquet"))
    write_file(tmp_path / "raw" / ".late" / "_b.csv", LATE_ARRIVING_CSV)
    with unreadable([tmp_path / "raw" / "a.csv"]):
        with stop_before_commit():
            run_ingestion()
        with pytest.raises(TimeoutError):
            run_ingestion(on_written=raise_timeout)
        assert published_flights(spark, destination) == [2, 2]
        retry_report = run_ingestion()
        published_paths = set(tmp_path.glob("gold/**/*"))
        assert run_ingestion() == {}
    assert retry_report == {1: (1, 1, 1, 2, 128.5), None: (1, 1, 1, 1, 163.5)}
    assert set(tmp_path.glob("gold/**/*")) == published_paths > february_files != set()
    assert_matches_full_rebuild(spark, feed, destination)
    store = IngestionStore(spark, str(tmp_path / "store"))
    assert sorted(
        Path(row.source_file).name for row in store.ledger().collect()
    ) == sorted([*INITIAL_FILES, "_b.csv"])
    assert store.flights().count() == 4


def test_republishes_all_months_after_lookup_change_or_full_refresh(
    spark, tmp_path, feed, destination
):
    store = IngestionStore(spark, str(tmp_path / "store"))
    store.run(feed, destination)
    write_file(Path(feed.carrier_lookup), "Code,Airline Name\nC1,Renamed\n")
    store.run(feed, destination)
    assert_matches_full_rebuild(spark, feed, destination)
    refresh(spark, feed, destination)
    write_file(tmp_path / "raw" / "b.csv", LATE_ARRIVING_CSV)
    store.run(feed, destination)
    assert_matches_full_rebuild(spark, feed, destination)


def test_rejects_file_modified_after_ingestion(spark, tmp_path, feed):
    land(spark, feed, str(tmp_path / "landed"))
    write_file(
        tmp_path / "raw" / "blank.csv", csv_text([make_flight()], REQUIRED_COLUMNS)
    )
    with pytest.raises(InputError, match="blank.csv has changed"):
        land(spark, feed, str(tmp_path / "landed"))


def test_incremental_land_merge_and_upsert_match_full_rebuild(
    spark, tmp_path, feed, destination
):
    landing_dir = str(tmp_path / "landed")

    def run_incremental_load():
        land(spark, feed, landing_dir)
        totals = RouteTotals(spark, str(tmp_path / "totals"))
        current_table = CurrentFlightsTable(spark, str(tmp_path / "current"))
        totals.add_landed(landing_dir)
        totals.publish(read_lookups(spark, landing_dir), destination)
        current_table.upsert_landed(landing_dir)
        return current_table

    run_incremental_load()
    for name in ("b.csv", "c.csv"):
        february_files = set(tmp_path.glob("gold/**/period=202402/*.parquet"))
        with unreadable(
            [
                *tmp_path.glob("landed/flights.parquet/batch-*/*.parquet"),
                *tmp_path.glob("raw/*.csv"),
            ]
        ):
            write_file(tmp_path / "raw" / name, LATE_ARRIVING_CSV)
            current_table = run_incremental_load()
        assert february_files <= set(tmp_path.glob("gold/**/*.parquet"))
    assert_matches_full_rebuild(spark, feed, destination)
    assert sorted(
        current_table.read().select("dep_delay", "rows_received").collect()
    ) == [(0, 1), (30, 3)]
