"""Boundary tests for each report. The default flight scores friction 15, weather 10 and health 163.5."""

from airledger.reports import queries
from tests.tables import make_flight
from tests.worked import assert_rows, day, flights


def test_health_scores_within_tolerance_share_a_rank(run):
    rows = [
        make_flight(op_carrier=code, dep_delay=delay)
        for code, delay in (("A", 0), ("B", 5e-10), ("C", 1e-8))
    ]
    result = run(
        queries.carrier_monthly_scorecard,
        [*rows, make_flight(op_carrier="D", air_time=0)],
    )
    assert_rows(
        result.drop("year", "month", "total_flights"),
        ("A", 15, 0.15, 100, 10, 163.5, 1),
        ("B", 15, 0.15, 100, 10, 163.5, 1),
        ("C", 15 + 1e-8, 0.15, 100, 10, 163.5 - 1e-8, 3),
        ("D", 15, None, 100, 10, None, None),
    )


def test_taxi_out_is_attributed_to_origin_and_taxi_in_to_destination(run):
    rows = [
        make_flight(taxi_out=20),
        make_flight(origin="BBB", dest="CCC", taxi_in=7, air_time=None),
    ]
    assert_rows(
        run(queries.airport_bottleneck_ranking, rows),
        (2024, "AAA", 1, 0, 20, None, 100, 0.2, 2),
        (2024, "BBB", 1, 1, 10, 5, 100, 0.15, 3),
        (2024, "CCC", 0, 1, None, 7, None, 7, 1),
    )


def test_best_carrier_requires_five_flights_and_breaks_ties_by_volume(run):
    rows = flights("op_carrier", *"AAAAABBBBBB", dep_delay=16) + flights(
        "op_carrier", *"CCCC"
    )
    assert_rows(
        run(queries.best_carrier_per_route, rows),
        (2024, "AAA", "BBB", "B", 6, 60, "A", 60),
    )


def test_worst_routes_returns_ten_and_breaks_ties_by_airport_code(run):
    rows = [
        *flights("dest", *"BCDEFGHIJKL"),
        make_flight(dest="Z", dep_delay=1),
        make_flight(dest="A", air_time=0),
    ]
    result = run(queries.worst_routes_by_health, rows).select("place", "dest", "health")
    assert_rows(
        result,
        (1, "Z", 162.5),
        *((rank, dest, 163.5) for rank, dest in enumerate("BCDEFGHIJ", 2)),
    )


def test_health_changes_cross_year_boundary_but_not_missing_months(run):
    rows = [
        *flights("fl_date", "2023-12-31", "2024-03-01"),
        make_flight(arr_delay=16, air_time=50, o_prcp=2),
    ]
    assert_rows(
        run(queries.health_change_breakdown, rows),
        (2024, 1, "C1", -16, -1.5, -4, -60, -81.5),
    )


def test_cube_distinguishes_null_origin_from_subtotal(run):
    result = run(
        queries.punctuality_cube,
        [
            make_flight(dep_delay=15),
            make_flight(origin=None, dep_delay=15.5, arr_delay=None),
        ],
    )
    assert_rows(
        result.filter("rolled_up >= 14").drop("year", "month", "op_carrier"),
        (14, "AAA", 1, 100, 100, 15, 0),
        (14, None, 1, 0, 0, 15.5, None),
        (15, None, 2, 50, 50, 15.25, 0),
    )


def test_trends_use_exact_month_offsets_and_reset_year_to_date(run):
    rows = [
        *flights("fl_date", "2023-01-31", "2024-01-01"),
        *[make_flight(fl_date="2023-12-01", arr_delay=16)] * 3,
    ]
    assert_rows(
        run(queries.route_trends, rows).drop("origin", "dest"),
        (2023, 1, 1, 100, None, None, None, None, 100),
        (2023, 12, 3, 0, None, None, None, None, 25),
        (2024, 1, 1, 100, 3, 0, 1, 100, 100),
    )


def test_rolling_window_excludes_flights_after_28_days(run):
    rows = [
        make_flight(fl_date="2024-01-01", arr_delay=None),
        *flights("fl_date", "2024-01-28", "2024-01-29"),
    ]
    assert_rows(
        run(queries.rolling_carrier_reliability, rows).drop("op_carrier", "origin"),
        (day("2024-01-01"), 1, 1, 40),
        (day("2024-01-28"), 1, 2, 70),
        (day("2024-01-29"), 1, 2, 100),
    )


def test_peers_are_other_carriers_in_the_same_month(run):
    rows = [
        *flights("arr_delay", 0, 16, 16, 16, op_carrier="C2"),
        *flights("fl_date", "2024-01-31", "2024-02-01"),
    ]
    assert_rows(
        run(queries.carrier_vs_route_peers, rows),
        (2024, "C1", 2, 1, 100, 25),
        (2024, "C2", 4, 4, 25, 100),
    )


def test_on_time_thresholds_are_inclusive(run):
    rows = [
        make_flight(dep_delay=5, arr_delay=180),
        make_flight(op_carrier="C2", dep_delay=None, arr_delay=15.5),
    ]
    result = run(queries.on_time_threshold_sweep, rows).filter("op_carrier = 'C1'")
    expected = (
        (0, 0, 1),
        (5, 40, 1),
        (15, 40, 1),
        (30, 40, 2),
        (60, 40, 2),
        (180, 100, 1),
    )
    assert_rows(
        result.select("threshold", "reliability", "reliability_rank"), *expected
    )


def test_weather_band_boundaries(run):
    rows = [
        make_flight(o_prcp=2.5, o_wspd=20, d_wspd=40, arr_delay=16),
        make_flight(dest=None, o_prcp=2.6, o_wspd=None),
    ]
    assert_rows(
        run(queries.weather_band_impact, rows),
        ("departure", "AAA", "light", "windy", 1, 100, 0, 10),
        ("departure", "AAA", "heavy", "unknown", 1, 100, 0, 10),
        ("arrival", "BBB", "dry", "storm", 1, 0, 16, 5),
    )


def test_correlations_use_complete_pairs_and_require_nonzero_variance(run):
    rows = [
        make_flight(o_prcp=precipitation, dep_delay=delay)
        for precipitation, delay in ((0, 0), (1, 20), (2, 10), (3, None))
    ]
    result = run(queries.weather_delay_correlation, rows).filter(
        "weather_measure = 'o_prcp'"
    )
    expected = (
        ("dep_delay", 3, 0.5),
        ("arr_delay", 4, None),
        ("taxi_out", 4, None),
        ("taxi_in", 4, None),
    )
    assert_rows(result.drop("op_carrier", "weather_measure"), *expected)


def test_percentiles_are_discrete_and_tail_includes_ties(run):
    rows = flights("arr_delay", -9, 1, 2, 3, 4, 6, 7, 20, 20, 50, None)
    assert_rows(
        run(queries.route_delay_percentiles, rows),
        ("AAA", "BBB", "C1", 10, 4, 20, 50, 30),
    )


def test_each_flight_has_one_outcome(run):
    rows = [
        *flights("arr_delay", 15.5, None),
        *flights("arr_delay", 15, "NA", dep_delay=None),
    ]
    assert_rows(
        run(queries.completion_rates, rows), (2024, 1, "C1", 4, 1, 1, 1, 1, 50, 25, 50)
    )


def test_delay_recovery_at_haul_length_boundaries(run):
    rows = [
        make_flight(air_time=89.5, dep_delay=16, arr_delay=15),
        make_flight(air_time=90, dep_delay=15, arr_delay=16),
    ]
    rows += [
        make_flight(air_time=180, dep_delay=20, arr_delay=30),
        make_flight(air_time=None, arr_delay=None),
    ]
    expected = (
        ("C1", "short", 1, 1, 1, 0, 1),
        ("C1", "medium", 1, 0, 0, 1, None),
        ("C1", "long", 1, 1, 0, 0, -10),
    )
    assert_rows(run(queries.delay_recovery, rows), *expected)


def test_excess_taxi_time_uses_tenth_percentile_baseline(run):
    rows = flights("taxi_out", 0, 4, *[10] * 8, 25, 26)
    assert_rows(run(queries.excess_taxi_time, rows), ("AAA", 2024, 1, 11, 135, 31, 1))


def test_day_with_half_of_flights_on_time_ends_disruption_streak(run):
    disrupted_flights = flights(
        "fl_date",
        *(f"2024-01-0{day_of_month}" for day_of_month in (1, 3, 4, 5, 6)),
        dep_delay=None,
    )
    result = run(queries.airport_disruption_spells, [*disrupted_flights, make_flight()])
    assert_rows(result, ("AAA", day("2024-01-03"), day("2024-01-04"), 2, 2, 0, 0, 5))


def test_anomaly_requires_seven_baseline_days_in_28_and_z_score_above_three(run):
    baseline = list(enumerate([8, 8, 8, 10, 12, 12, 12], 1))
    rows = [
        make_flight(origin=code, fl_date=f"2024-01-0{day_of_month}", dep_delay=delay)
        for code in "ABC"
        for day_of_month, delay in baseline
    ]
    delay_spikes = (
        ("A", "2024-01-29", 16.5),
        ("B", "2024-01-29", 16),
        ("C", "2024-01-30", 99),
    )
    rows += [
        make_flight(origin=code, fl_date=date, dep_delay=delay)
        for code, date, delay in delay_spikes
    ]
    assert_rows(
        run(queries.airport_delay_anomalies, rows),
        ("A", day("2024-01-29"), 1, 16.5, 7, 10, 2),
    )


def test_seasonal_punctuality_aggregates_across_years_and_breaks_ties_by_earliest_weekday(
    run,
):
    rows = [
        *flights("fl_date", "2024-01-01", "2024-01-05", "2024-01-07"),
        make_flight(fl_date="2023-01-02", dep_delay=16),
    ]
    assert_rows(
        run(queries.seasonal_punctuality, rows),
        ("AAA", 1, 4, 50, None, None, None, 100, None, 100, 5),
    )


def test_leading_carrier_ties_are_broken_by_code_point_order(run):
    result = run(queries.route_competition, flights("op_carrier", *"aaBBC", None))
    assert_rows(result, (2024, "AAA", "BBB", 5, 3, "B", 40, 3600, 100))


def test_service_spans_cross_year_boundary_and_count_gap_months(run):
    rows = flights("fl_date", "2023-12-01", "2024-01-31", "2024-04-30")
    assert_rows(
        run(queries.route_service_spans, rows).drop("op_carrier", "origin", "dest"),
        (day("2023-12-01"), day("2024-01-01"), 2, 2, None),
        (day("2024-04-01"), day("2024-04-01"), 1, 1, 2),
    )
