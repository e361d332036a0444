"""Tests for the extracts, snapshot diffs and catalog queries built on the published tables."""

import pytest

from airledger.operators.summary import summarize
from airledger.plans.changes import diff_snapshots
from airledger.plans.gold import build_airline, build_customers
from airledger.plans.publishing import Destination, publish
from airledger.plans.queries import (
    TRIAL_DATABASE,
    catalog_sql_carrier_years,
    build_dashboard_extracts,
)
from airledger.plans.serving import EXTRACTS
from airledger.sources.catalog import DATABASE, read_catalog_table
from airledger.sources.tables import read_flights, read_lookups
from tests.compare import assert_same_rows
from tests.tables import make_flight, raw_flights


@pytest.fixture(scope="module")
def extracts(spark, awkward_dir):
    return build_dashboard_extracts(spark, awkward_dir)


@pytest.mark.parametrize(
    ("name", "grain"),
    [extract for grains in EXTRACTS.values() for extract in grains.items()],
)
def test_extract_counts_each_flight_once(spark, awkward_dir, extracts, name, grain):
    pct_columns = ("on_time_dep_pct", "on_time_arr_pct")
    expected_df = summarize(read_flights(spark, awkward_dir), grain).withColumnRenamed(
        "total_flights", "flights"
    )
    extract_df = extracts.filter(extracts.extract == name)
    assert_same_rows(
        extract_df.select(*grain, "flights", *pct_columns),
        expected_df.select(*grain, "flights", *pct_columns),
    )


def test_snapshot_diff_reports_added_removed_and_restated_groups(spark, awkward_dir):
    def build_snapshot(*rows):
        return build_airline(
            raw_flights(spark, [make_flight(dest="SAME"), *rows]),
            read_lookups(spark, awkward_dir),
        )

    before_df = build_snapshot(
        make_flight(dest="GONE"), make_flight(dest="SLOW"), make_flight(dest="ZERO")
    )
    after_df = build_snapshot(
        make_flight(dest="NEW"),
        make_flight(dest="SLOW", dep_delay=1),
        make_flight(dest="ZERO", air_time=0),
    )
    changes = diff_snapshots(before_df, after_df).select("dest", "change").collect()
    assert sorted(changes) == [
        ("GONE", "removed"),
        ("NEW", "added"),
        ("SLOW", "restated"),
        ("ZERO", "restated"),
    ]


def test_trial_run_leaves_published_tables_unchanged(spark, tmp_path, small_dir):
    publish(
        build_customers(
            raw_flights(spark, [make_flight()]), read_lookups(spark, small_dir)
        ),
        Destination(str(tmp_path)),
    )
    try:
        assert catalog_sql_carrier_years(spark, small_dir).count() > 1
        assert (
            read_catalog_table(spark, "airline").count()
            == 1
            < read_catalog_table(spark, "airline", TRIAL_DATABASE).count()
        )
    finally:
        for table in ("airline", "customers"):
            spark.sql(f"DROP TABLE {DATABASE}.{table}")
