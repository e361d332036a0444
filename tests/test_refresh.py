"""Tests for the CSV refresh, using synthetic flights with hand-calculated results."""

from dataclasses import replace
from pathlib import Path

import pytest

from airledger.columns import REQUIRED_COLUMNS
from airledger.functions.scores import HEALTH, RELIABILITY, SCORES
from airledger.plans import publishing
from airledger.plans.gold import build_customers
from airledger.plans.publishing import (
    Destination,
    publish,
    register_pair,
    get_active_folder,
)
from airledger.plans.refresh import refresh, refresh_folder
from airledger.rules import Rules, Weights
from airledger.sources.catalog import CatalogError, read_catalog_table, register_table
from airledger.sources.listing import InputError
from airledger.sources.parquet import replace_table
from airledger.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import csv_text, make_flight, write_feed, write_file

HEADER = ",".join(REQUIRED_COLUMNS).upper()
FILES = {
    "a.csv": f"""{HEADER}
2019-01-05,C1,AAA,BBB,15.0,16,10,4,100,0,4,0.5,2
2019-01-20 08:30:00,C1,AAA,BBB,-5,-10,20,6,100,1,6,0.5,4
2019-02-01,C1,AAA,BBB,,,,,,,,,
2019-01-07,C1,BBB,AAA,0,0,10,5,0,0,0,0,0
""",
    "2019/late ones/b.csv": f"""{HEADER}
2019-01-09,C9,AAA,ZZZ,30,40,10,5,,,,,
not-a-date,C1,AAA,BBB,15.5,NA,8,2,50,0,1,0,1
2019-03-01,C1,,BBB,10,10,6,4,40,0,0,0,0
2019-03-02,C1,,BBB,,,,,,,,,
""",
}
# Maps (month, origin, dest) to the flight count, both on-time percentages and the five scores.
EXPECTED = {
    (1, "AAA", "BBB"): (2, 100, 50, 28, 0.2, 70, 9, 122),
    (2, "AAA", "BBB"): (1, 0, 0, 0, 0, 0, 0, 100),
    (1, "BBB", "AAA"): (1, 100, 100, 15, None, 100, 0, None),
    (1, "AAA", "ZZZ"): (1, 0, 0, 85, 15, 0, 0, -135),
    (None, "AAA", "BBB"): (1, 0, 0, 25.5, 0.2, 0, 2, 68.5),
    (3, None, "BBB"): (2, 50, 50, 30, 0.25, 50, 0, 117.5),
}


@pytest.fixture
def feed(tmp_path):
    return write_feed(tmp_path, FILES)


@pytest.fixture
def destination(tmp_path, database):
    return Destination(str(tmp_path / "lake house" / "gold"), database)


def count_published_flights(spark, destination):
    tables = (
        read_catalog_table(spark, name, destination.database)
        for name in ("customers", "airline")
    )
    return [table.groupBy().sum("total_flights").first()[0] for table in tables]


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def write_extra_flight_file(feed, filename="more.csv"):
    write_file(Path(feed.folder, filename), csv_text([make_flight()]))


@pytest.mark.parametrize("layout", [{}, {"uniform": True}])
def test_refresh_produces_expected_metrics_scores_and_names(
    spark, feed, destination, layout
):
    airline_df = refresh(spark, replace(feed, **layout), destination)
    rows = {(row.month, row.origin, row.dest): row for row in airline_df.collect()}
    assert rows.keys() == EXPECTED.keys()
    for key, expected in EXPECTED.items():
        columns = ("total_flights", "on_time_dep_pct", "on_time_arr_pct", *SCORES)
        assert tuple(rows[key][name] for name in columns) == pytest.approx(expected)
    assert rows[1, "AAA", "BBB"][17:20] == (
        "Alpha Field, North",
        'Beta "Old" Field',
        "Carrier One",
    )
    assert rows[1, "AAA", "ZZZ"][17:20] == ("Alpha Field, North", None, None)
    assert rows[2, "AAA", "BBB"].avg_air_time is None
    assert_same_rows(
        spark.read.parquet(f"{destination.folder}/customers"),
        airline_df.select(airline_df.columns[:20]),
    )


def test_each_flight_is_counted_once_with_unique_lookup_keys(spark, awkward_dir, feed):
    raw_df = read_table(spark, awkward_dir, "flights")
    rows = build_customers(raw_df, feed.lookups(spark)).collect()
    assert sum(row.total_flights for row in rows) == raw_df.count()
    assert all(
        0 <= row.on_time_dep_pct <= 100 and 0 <= row.on_time_arr_pct <= 100
        for row in rows
    )


def test_custom_rules_change_scores(spark, feed, destination):
    rules = Rules(
        whole_minutes=True, weights=Weights(arrival=0.5, departure=0.5, weather=0)
    )
    undated_row = (
        refresh(spark, feed, destination, rules).filter("year IS NULL").first()
    )
    assert (
        undated_row.on_time_dep_pct,
        undated_row[RELIABILITY],
        undated_row[HEALTH],
    ) == (100, 50, 122.5)


def test_duplicate_lookup_key_duplicates_joined_rows(spark, feed, destination):
    write_file(Path(feed.origin_lookup), "Code,Airport Name\nAAA,One\nAAA,Two\n")
    assert refresh_folder(spark, feed, destination.folder, "customers").count() == 10


@pytest.mark.parametrize(
    "options", [{}, {"standby": False}, {"partition_by": ("year", "month")}]
)
def test_rerun_overwrites_output_and_picks_up_new_files(
    spark, feed, destination, options
):
    destination = replace(destination, **options)
    first_result = refresh(spark, feed, destination).toArrow()
    assert_same_rows(refresh(spark, feed, destination), first_result)
    write_extra_flight_file(feed)
    refresh(spark, feed, destination)
    assert count_published_flights(spark, destination) == [9, 9]


@pytest.mark.parametrize("uniform", [False, True])
@pytest.mark.parametrize(
    "files",
    [
        None,
        {},
        {"a.csv": ""},
        {"a.csv": csv_text([make_flight()], REQUIRED_COLUMNS[:-1])},
    ],
)
def test_invalid_input_leaves_output_unchanged(
    spark, tmp_path, feed, destination, files, uniform
):
    replace_table(spark.range(3), f"{destination.folder}/customers")
    contents_before = read_folder_contents(destination.folder)
    invalid_feed = (
        replace(feed, folder=str(tmp_path / "absent"))
        if files is None
        else write_feed(tmp_path / "bad", files)
    )
    with pytest.raises(InputError):
        refresh(spark, replace(invalid_feed, uniform=uniform), destination)
    assert read_folder_contents(destination.folder) == contents_before


def test_rejects_output_inside_raw_folder(spark, feed, destination):
    with pytest.raises(InputError, match="inside the raw folder"):
        refresh(spark, feed, replace(destination, folder=f"file://{feed.folder}/gold"))
    assert (
        refresh(spark, feed, replace(destination, folder=f"{feed.folder}-gold")).count()
        == 6
    )


def test_rejects_lookup_missing_name_column(spark, feed, destination):
    write_file(Path(feed.carrier_lookup), "Code,Name\nC1,Carrier One\n")
    with pytest.raises(InputError, match="Airline Name"):
        refresh(spark, feed, destination)
    assert not Path(destination.folder).exists()


def test_reordered_columns_are_read_by_header_but_fail_in_uniform_feed(
    spark, feed, destination
):
    refresh(spark, feed, destination)
    contents_before = read_folder_contents(destination.folder)
    write_file(
        Path(feed.folder, "z.csv"), csv_text([make_flight()], REQUIRED_COLUMNS[::-1])
    )
    with pytest.raises(Exception, match="header does not conform"):
        refresh(spark, replace(feed, uniform=True), destination)
    assert contents_before.items() <= read_folder_contents(destination.folder).items()
    assert count_published_flights(spark, destination) == [8, 8]
    added_row = refresh(spark, feed, destination).filter("year = 2024").first()
    assert (added_row.origin, added_row.avg_air_time) == ("AAA", 100)


def test_failed_write_skips_catalog_registration(spark, feed, destination):
    unrelated_file = Path(
        write_file(Path(destination.folder, "airline", "notes.txt"), "not a table")
    )
    with pytest.raises(FileExistsError):
        refresh(spark, feed, destination)
    assert unrelated_file.exists()
    assert not spark.catalog.databaseExists(destination.database)


@pytest.mark.parametrize("last_written", ["customers", "airline"])
def test_previous_tables_stay_readable_after_failed_publish(
    spark, feed, destination, last_written
):
    def fail_after_write(table):
        if table == last_written:
            raise TimeoutError

    refresh(spark, feed, destination)
    write_extra_flight_file(feed)
    for _ in range(2):
        with pytest.raises(TimeoutError):
            publish(
                build_customers(feed.flights(spark), feed.lookups(spark)),
                destination,
                on_written=fail_after_write,
            )
        assert count_published_flights(spark, destination) == [8, 8]
        assert spark.read.parquet(f"{destination.folder}/customers").count() == 6
    refresh(spark, feed, destination)
    assert count_published_flights(spark, destination) == [9, 9]
    assert spark.read.parquet(f"{destination.folder}/airline").count() == 7


def test_standby_tables_serve_reads_when_primary_write_fails(spark, feed, destination):
    written_tables = []

    def fail_from_third_write(table):
        written_tables.append(table)
        if len(written_tables) >= 3:
            raise TimeoutError

    refresh(spark, feed, destination)
    write_extra_flight_file(feed)
    for _ in range(2):
        with pytest.raises(TimeoutError):
            publish(
                build_customers(feed.flights(spark), feed.lookups(spark)),
                destination,
                on_written=fail_from_third_write,
            )
        assert count_published_flights(spark, destination) == [9, 9]
        write_extra_flight_file(feed, "tenth.csv")
    refresh(spark, feed, destination)
    assert (
        count_published_flights(spark, destination),
        get_active_folder(spark, destination),
    ) == ([10, 10], destination.folder)


def test_partial_registration_is_rolled_back(spark, feed, destination, monkeypatch):
    def failing_register_table(session, database, name, location):
        if location.endswith("_standby/customers"):
            raise TimeoutError
        register_table(session, database, name, location)

    refresh(spark, feed, destination)
    write_extra_flight_file(feed)
    monkeypatch.setattr(publishing, "register_table", failing_register_table)
    with pytest.raises(TimeoutError):
        refresh(spark, feed, destination)
    assert count_published_flights(spark, destination) == [8, 8]


def test_registration_refreshes_data_and_schema_without_deleting_files(
    spark, feed, destination
):
    refresh(spark, feed, destination).count()
    replace_table(
        spark.range(2).selectExpr("id", "'x' AS note"), f"{destination.folder}/airline"
    )
    contents_before = read_folder_contents(destination.folder)
    register_pair(spark, destination.folder, destination.database)
    assert sorted(
        read_catalog_table(spark, "airline", destination.database).collect()
    ) == [(0, "x"), (1, "x")]
    assert read_folder_contents(destination.folder) == contents_before


def test_managed_table_is_never_dropped(spark, feed, destination):
    spark.sql(f"CREATE DATABASE {destination.database}")
    spark.range(4).write.saveAsTable(f"{destination.database}.airline")
    with pytest.raises(CatalogError):
        refresh(spark, feed, destination)
    assert read_catalog_table(spark, "airline", destination.database).count() == 4
    assert not spark.catalog.tableExists(f"{destination.database}.customers")
