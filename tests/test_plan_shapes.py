"""Tests for the physical plan properties that keep queries efficient at scale."""

import re
from datetime import date

import pytest

from airledger.cli import discover_queries
from airledger.models.queries import arrival_delay_model, on_time_arrival_model
from airledger.operators import sizing
from airledger.operators.cleaning import split_by_date
from airledger.operators.joins import BROADCAST_THRESHOLD_KEY
from airledger.plans.queries import airline_table, clean_flights, refresh_changes
from airledger.quality.records import add_rejection_reasons
from airledger.reports import queries as reports
from airledger.sources.tables import read_table
from airledger.timetable.queries import delay_propagation, missed_connections
from tests.compare import read_typed_flights

REPORT_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == reports.__name__
]


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a helper that captures the full query plan. Disable size-check snapshots, which would hide the scan."""
    monkeypatch.setattr(sizing, "snapshot", lambda df: df)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_airline_table_shuffles_once(spark, small_dir, plan_of):
    nodes = get_plan_nodes(plan_of(airline_table(spark, small_dir)))
    assert [
        nodes.count(name)
        for name in ("Scan", "HashAggregate", "Exchange", "BroadcastHashJoin")
    ] == [4, 2, 1, 3]


def test_lookups_above_size_threshold_are_not_broadcast(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set(BROADCAST_THRESHOLD_KEY, "100")
    assert "BroadcastExchange" not in get_plan_nodes(
        plan_of(airline_table(session, small_dir))
    )


@pytest.mark.parametrize("query", REPORT_QUERIES)
def test_report_scans_once_and_aggregates_before_shuffle(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    nodes = get_plan_nodes(plan)
    assert nodes.count("Scan") == 1
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_scan_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(reports.route_delay_percentiles(spark, small_dir))
    assert (
        "ReadSchema: struct<op_carrier:string,origin:string,dest:string,arr_delay:string>"
        in plan
    )


def test_refresh_changes_scans_once(spark, small_dir, plan_of):
    assert get_plan_nodes(plan_of(refresh_changes(spark, small_dir))).count("Scan") == 1


def test_split_by_date_pushes_down_filters_without_losing_rows(
    spark, awkward_dir, plan_of
):
    train_df, holdout_df = split_by_date(
        read_table(spark, awkward_dir, "flights"), date(2024, 7, 1)
    )
    assert "LessThan(fl_date,2024-07-01)" in plan_of(train_df)
    assert "GreaterThanOrEqual(fl_date,2024-07-01)" in plan_of(holdout_df)
    assert train_df.count() == len(
        read_typed_flights(awkward_dir, "flight_date < '2024-07-01'")
    )
    assert holdout_df.count() == len(
        read_typed_flights(awkward_dir, "flight_date >= '2024-07-01'")
    )


def test_delay_propagation_shuffles_once(spark, small_dir, plan_of):
    assert (
        get_plan_nodes(plan_of(delay_propagation(spark, small_dir))).count("Exchange")
        == 1
    )


def test_missed_connections_shuffles_arrivals_once(foreign_spark, small_dir, plan_of):
    plan = plan_of(missed_connections(foreign_spark, small_dir))
    assert len(re.findall(r"\) Exchange\nInput .*sched_arr", plan)) == 1
    assert get_plan_nodes(plan).count("Exchange") == 9


def screened_flights(spark, data_dir):
    return add_rejection_reasons(read_table(spark, data_dir, "flights"))


@pytest.mark.parametrize(
    "query",
    [
        airline_table,
        clean_flights,
        screened_flights,
        on_time_arrival_model,
        arrival_delay_model,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, capsys, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    query(session, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
