"""Tests for the aircraft and timetable queries, using synthetic legs and hand-computed expected results."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

from airledger.sources.tables import read_legs
from airledger.statements import load_statement
from airledger.timetable import itineraries, queries, sweep
from tests.compare import assert_same_rows, run_sql
from tests.tables import leg, write_tables


def collect_query_rows(query, spark, data_dir, legs):
    return sorted(
        map(tuple, query(spark, write_tables(data_dir, flight_legs=legs)).collect())
    )


def test_delay_propagates_until_absorbed_by_ground_time(spark, tmp_path):
    legs = [
        leg(1, "AB", 0, 60, dep_delay=50, arr_delay=50),
        leg(2, "BC", 100, 160, dep_delay=45, arr_delay=35),
        leg(3, "CX", 170, 180, dep_delay=None),
        leg(4, "CD", 180, 240, dep_delay=20, arr_delay=20),
        leg(5, "DE", 290, 350, dep_delay=5, arr_delay=90),
        leg(6, "ZA", 380, 440, dep_delay=90),
    ]
    assert [
        (row[0], row[3], *row[5:])
        for row in collect_query_rows(queries.delay_propagation, spark, tmp_path, legs)
    ] == [
        (1, 1, 0, 50, 1, 60),
        (2, 2, 40, 5, 1, 0),
        (4, 3, 20, 0, 1, 0),
        (5, 4, 0, 5, 5, 0),
        (6, 5, 0, 90, 6, 0),
    ]


def test_chronically_late_months_require_ten_days_with_more_than_half_late(
    spark, tmp_path
):
    delays_by_month = {
        "2023-10": [31] * 9,
        "2023-11": [31] * 6 + [30] * 4,
        "2023-12": [None] * 10,
        "2024-01": [40] * 10,
        "2024-02": [31] * 5 + [30] * 5,
    }
    daily_delays = [
        (f"{month}-{day:02d}", delay)
        for month, delays in delays_by_month.items()
        for day, delay in enumerate(delays, 1)
    ]
    legs = [
        leg(leg_id, "AB", 0, 60, day, arr_delay=delay)
        for leg_id, (day, delay) in enumerate(daily_delays)
    ]
    assert collect_query_rows(
        queries.chronically_late_flights, spark, tmp_path, legs
    ) == [("C1", "1", "A", "B", date(2023, 11, 1), date(2024, 1, 1), 3, 30, 26, 35.3)]


def test_departure_queues_count_simultaneous_legs_span_year_boundary_and_end_at_takeoff(
    spark, tmp_path
):
    departures = [(-5, 20), (-5, 5), (0, 12), (15, 8)]
    legs = [
        leg(leg_id, "AB", 0, 60, "2024-01-01", dep_delay=delay, taxi_out=taxi)
        for leg_id, (delay, taxi) in enumerate(departures)
    ]
    assert collect_query_rows(queries.departure_queues, spark, tmp_path, legs) == [
        ("A", 2023, 1, 2, 12.5, None),
        ("A", 2024, 0, 1, 8, 8),
        ("A", 2024, 1, 1, 12, 8),
    ]


def test_missed_connections_at_time_window_boundaries(spark, tmp_path):
    # The inbound leg is scheduled to arrive at minute 100 and actually arrives at 160.
    outbound = [
        ("HA", 200, 0),
        ("HB", 144, 99),
        ("HB", 145, 0),
        ("HC", 280, -90),
        ("HD", 281, 0),
        ("HE", 150, None),
    ]
    outbound += [("HF", 189, 0), ("HF", 1600, 0), ("HG", 189, 0), ("HG", 1601, 0)]
    legs = [
        leg(leg_id, route, dep_minute, dep_minute + 60, dep_delay=delay)
        for leg_id, (route, dep_minute, delay) in enumerate(outbound)
    ]
    actual = collect_query_rows(
        queries.missed_connections,
        spark,
        tmp_path,
        [*legs, leg(99, "AH", 0, 100, arr_delay=60)],
    )
    assert actual == [("C1", "H", 2024, 1, 5, 1, 3, 1, (83 + 1440) / 2)]


def test_missed_connections_with_ties_duplicate_ids_and_nulls(spark, tmp_path):
    inbound = [leg(1, "AH", 0, 100, arr_delay=60)] * 2 + [
        leg(2, "AH", 0, 100, arr_delay=None)
    ]
    tied_legs = [
        leg(leg_id, "HB", 150, 210, dep_delay=delay)
        for leg_id, delay in [(4, 50), (3, 0), (3, 0), (None, 70)]
    ]
    invalid_legs = [
        leg(5, "HD", 150, 210, op_carrier=None),
        leg(6, "HD", 150, 210, dest=""),
        leg(7, "HH", 150, 210),
    ]
    legs = [*inbound, *tied_legs, *invalid_legs, leg(None, "HC", 150, 210)]
    assert collect_query_rows(queries.missed_connections, spark, tmp_path, legs) == [
        ("C1", "H", 2024, 1, 6, 4, 2, 0, 40)
    ]


def test_connections_and_waits_span_time_bucket_boundaries(foreign_spark, tmp_path):
    rng, legs = random.Random(5), []
    for leg_id in range(2000):
        dep_minute = rng.randrange(0, 14 * 1440, 15) + rng.choice([0, 0, 0.5])
        delays = {
            name: rng.choice([-15, 0, 15, 120, 1500, None])
            for name in ("dep_delay", "arr_delay")
        }
        legs.append(
            leg(
                leg_id,
                rng.choices("HHHHAABCD", k=2),
                dep_minute,
                dep_minute + 60,
                "1969-12-25",
                **delays,
            )
        )
    data_dir = write_tables(tmp_path, flight_legs=legs)
    expected = run_sql(load_statement("timetable/missed_connections"), data_dir)
    assert_same_rows(queries.missed_connections(foreign_spark, data_dir), expected)


def brute_force_best_journeys(legs):
    """Return the best journey rank per (day, origin, dest), using a breadth-first search from every leg."""
    departures, best_ranks = defaultdict(list), {}
    for row in legs.values():
        departures[row["flight_date"], row["origin"]].append(row)
    for first_leg in legs.values():
        day, frontier, visited, leg_count = (
            first_leg["flight_date"],
            {first_leg["leg_id"]},
            set(),
            0,
        )
        while frontier:
            visited, leg_count, frontier_legs = (
                visited | frontier,
                leg_count + 1,
                [legs[leg_id] for leg_id in frontier],
            )
            for last_leg in frontier_legs:
                key, rank = (day, first_leg["origin"], last_leg["dest"]), (
                    last_leg["sched_arr"],
                    -first_leg["sched_dep"].timestamp(),
                    leg_count,
                )
                best_ranks[key] = min(best_ranks.get(key, rank), rank)
            frontier = {
                row["leg_id"]
                for last_leg in frontier_legs
                for row in departures[day, last_leg["dest"]]
                if is_valid_connection(last_leg, row)
            } - visited
    return {key: rank for key, rank in best_ranks.items() if key[1] != key[2]}


def is_valid_connection(inbound, outbound):
    return inbound["dest"] == outbound["origin"] and outbound["sched_dep"] >= inbound[
        "sched_arr"
    ] + timedelta(minutes=45)


def test_itineraries_are_valid_and_optimal(setting):
    valid_leg_filter = (
        "flight_date IS NOT NULL AND origin <> dest AND sched_arr > sched_dep"
    )
    table = run_sql(
        f"FROM ({load_statement('timetable/planned_legs')}) WHERE {valid_leg_filter}",
        setting[1],
    )
    legs = {row["leg_id"]: row for row in table.to_pylist()}
    journeys = queries.timetable_itineraries(*setting).toArrow().to_pylist()
    expected = brute_force_best_journeys(legs)
    assert len(journeys) == len(expected)
    for day, origin, dest, depart_at, arrive_at, leg_count, itinerary in map(
        dict.values, journeys
    ):
        journey_legs = [legs[int(leg_id)] for leg_id in itinerary.split(">")]
        summary = (
            journey_legs[0]["origin"],
            journey_legs[-1]["dest"],
            journey_legs[0]["sched_dep"],
            journey_legs[-1]["sched_arr"],
            len(journey_legs),
        )
        assert summary == (
            origin,
            dest,
            depart_at.replace(tzinfo=None),
            arrive_at.replace(tzinfo=None),
            leg_count,
        )
        assert all(is_valid_connection(*pair) for pair in pairwise(journey_legs)) and {
            row["flight_date"] for row in journey_legs
        } == {day}
        assert expected.pop((day, origin, dest)) == (
            summary[3],
            -summary[2].timestamp(),
            leg_count,
        )


def test_finds_long_journey_without_materializing_candidate_journeys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "airledger.sources.scratch.shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    legs = [
        leg(n, route, n * 100, n * 100 + 55)
        for n, route in enumerate(pairwise("ABCDEFG"))
    ]
    actual = collect_query_rows(
        queries.timetable_itineraries, spark, tmp_path / "tables", legs
    )
    assert len(actual) == 21 and actual[5][5:] == (6, "0>1>2>3>4>5")
    assert spark.read.parquet(
        str(tmp_path / "shared"), recursiveFileLookup=True
    ).count() == len(legs)


def test_earliest_arrivals_match_when_days_are_split_across_sweeps_and_joins(
    spark, tmp_path, monkeypatch
):
    rng, legs = random.Random(3), []
    for leg_id in range(70):
        route = rng.sample("ABCDEFG", 2)
        dep_minute = rng.randrange(0, 300, 15)
        day = f"2024-01-0{1 + (leg_id < 40)}"
        legs.append(
            leg(leg_id, route, dep_minute, dep_minute + rng.choice([15, 30, 90]), day)
        )
    legs_df = read_legs(spark, write_tables(tmp_path, flight_legs=legs))
    monkeypatch.setattr(sweep, "SWEEP_JOURNEYS", 90)
    sweep_df, hybrid_df = (
        itineraries.find_earliest_arrivals(legs_df, task_legs=limit)
        for limit in (40, 30)
    )
    assert_same_rows(sweep_df.drop("itinerary"), hybrid_df.drop("itinerary"))
    journeys = map(dict.values, sweep_df.toArrow().to_pylist())
    actual = {
        tuple(key): (arrive_at, -depart_at.timestamp(), leg_count)
        for *key, depart_at, arrive_at, leg_count, _ in journeys
    }
    assert actual == brute_force_best_journeys(dict(enumerate(legs)))
