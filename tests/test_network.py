"""Tests comparing the in-task and join-based graph algorithms with matrix reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from airledger.network import queries
from airledger.network.centrality import compute_airport_centrality
from airledger.network.components import find_carrier_components
from airledger.network.frontier import ROUTES_PER_SLICE
from airledger.network.journeys import find_fastest_journeys, fewest_legs
from airledger.sources.tables import read_flights
from airledger.statements import load_statement
from tests.compare import assert_same_rows, run_sql, read_typed_flights
from tests.tables import make_flight, typed_flights, write_tables


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a network with a directed chain of shuffled codes, a hub, an isolated component and a single-leg carrier."""
    codes = [f"X{index:02d}" for index in range(12)]
    random.Random(3).shuffle(codes)
    routes = [
        *pairwise(codes),
        *(("HUB", code) for code in codes[:3]),
        (codes[1], "HUB"),
        ("I1", "I2"),
        ("I2", "I1"),
    ]
    rows = [
        make_flight(origin=origin, dest=dest, air_time=30 + 20 * index)
        for index, (origin, dest) in enumerate(routes)
    ]
    rows += [rows[0], make_flight(origin="HUB", dest="HUB"), make_flight(origin=None)]
    rows += [make_flight(op_carrier="C2", fl_date="2024-02-01")]
    return write_tables(tmp_path_factory.mktemp("chain"), flights=rows)


def assert_stationary(result_df, data_dir, damping=0.85, tolerance=1e-12):
    actual = {row[:3]: row[3:] for row in result_df.collect()}
    expected = {}
    for (year, month), flights in read_typed_flights(
        data_dir, "origin <> dest AND year IS NOT NULL"
    ).groupby(["year", "month"]):
        airports, edges = np.unique(
            flights[["origin", "dest"]].to_numpy(), return_inverse=True
        )
        size = len(airports)
        adjacency = np.zeros((size, size))
        np.add.at(adjacency, tuple(edges.T), 1)
        departures = adjacency.sum(axis=1)
        adjacency[departures == 0] = 1
        transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
        pagerank = np.linalg.solve(
            np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
        )
        expected |= {
            (year, month, code): metrics
            for code, *metrics in zip(airports, departures, pagerank)
        }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(metrics, abs=tolerance)
        for key, metrics in expected.items()
    )


def assert_shortest_paths(result_df, data_dir):
    flights = read_typed_flights(
        data_dir, "origin <> dest AND taxi_out > 0 AND air_time > 0 AND taxi_in > 0"
    )
    route_minutes = (
        (flights.taxi_out + flights.air_time + flights.taxi_in)
        .groupby([flights.origin, flights.dest])
        .mean()
        .to_dict()
    )
    node_ids = {
        code: index
        for index, code in enumerate(
            {code for route in route_minutes for code in route}
        )
    }
    distances = np.full((len(node_ids), len(node_ids)), np.inf)
    for (origin, dest), duration in route_minutes.items():
        distances[node_ids[origin], node_ids[dest]] = duration
    for via in node_ids.values():
        distances = np.minimum(
            distances, distances[:, [via]] + 45 + distances[[via], :]
        )
    np.fill_diagonal(distances, np.inf)
    journeys = result_df.collect()
    assert (
        len(journeys)
        == len({row[:2] for row in journeys})
        == np.isfinite(distances).sum()
    )
    for origin, dest, total_minutes, itinerary in journeys:
        stops = itinerary.split(">")
        assert (stops[0], stops[-1]) == (origin, dest)
        assert abs(total_minutes - distances[node_ids[origin], node_ids[dest]]) < 1e-8
        assert (
            abs(
                total_minutes
                - sum(route_minutes[leg] + 45 for leg in pairwise(stops))
                + 45
            )
            < 1e-8
        )


def test_centrality_matches_stationary_distribution(setting):
    assert_stationary(queries.airport_centrality(*setting), setting[1])


def test_itineraries_are_valid_shortest_paths(setting):
    assert_shortest_paths(queries.fastest_itineraries(*setting), setting[1])


@pytest.mark.parametrize("task_legs", [1, 1000], ids=["by joins", "in tasks"])
class TestBothWaysOfSolving:
    def test_centrality(self, spark, chain_dir, task_legs):
        result_df = compute_airport_centrality(
            read_flights(spark, chain_dir), 0.3, 1e-6, task_legs
        )
        assert_stationary(result_df, chain_dir, 0.3, 1e-6)

    def test_components(self, spark, chain_dir, task_legs):
        result_df = find_carrier_components(read_flights(spark, chain_dir), task_legs)
        assert_same_rows(
            result_df,
            run_sql(load_statement("network/carrier_network_components"), chain_dir),
        )

    def test_components_of_many_networks(self, spark, small_dir, task_legs):
        result_df = find_carrier_components(read_flights(spark, small_dir), task_legs)
        assert_same_rows(
            result_df,
            run_sql(load_statement("network/carrier_network_components"), small_dir),
        )


def test_journeys_handle_large_hub_and_long_chain(foreign_spark, tmp_path):
    spokes = [f"S{index}" for index in range(3 * ROUTES_PER_SLICE)]
    chain = [f"X{index}" for index in range(12)]
    routes = [
        *((spoke, "HUB") for spoke in spokes),
        *(("HUB", spoke) for spoke in spokes),
        *pairwise(["S0", *chain]),
    ]
    rows = [
        make_flight(origin=origin, dest=dest, air_time=30 + index)
        for index, (origin, dest) in enumerate(routes)
    ]
    data_dir = write_tables(
        tmp_path, flights=[*rows, make_flight(origin="X0", dest="X5", air_time=5000)]
    )
    flights_df = read_flights(foreign_spark, data_dir)
    assert_same_rows(
        fewest_legs(flights_df),
        run_sql(load_statement("network/fewest_legs"), data_dir),
    )
    assert_shortest_paths(find_fastest_journeys(flights_df), data_dir)


def test_ties_are_broken_by_fewest_legs_then_itinerary_order(spark):
    air_times = {"AB": 200, "BD": 100, "AC": 100, "CD": 200, "DE": 100, "CE": 360}
    rows = [
        make_flight(origin=route[0], dest=route[1], air_time=air_time)
        for route, air_time in air_times.items()
    ]
    actual = {
        row.origin + row.dest: row[2:]
        for row in find_fastest_journeys(typed_flights(spark, rows)).collect()
    }
    assert (actual["AD"], actual["CE"]) == ((375, "A>B>D"), (375, "C>E"))
