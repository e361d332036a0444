"""Edge case tests for each data quality audit. The invalid records and files are synthetic."""

from airledger.columns import REQUIRED_COLUMNS
from airledger.quality import queries
from tests.tables import at, csv_text, make_flight, make_notice
from tests.worked import assert_rows, day, flights


def files(*contents):
    metadata = {"file_path": "raw/x.csv", "landed_at": at("2024-01-01")}
    return [
        {"file_id": file_id, "csv_text": text, **metadata}
        for file_id, text in enumerate(contents)
    ]


def airports(*entries):
    return [{"code": code, "airport_name": name} for code, name in entries]


def test_initial_report_excludes_rows_landed_at_start_of_day_six(run):
    rows = [make_flight(landed_at=at("2024-02-05 23:59:59.999999"))]
    rows += flights("file_id", 2, 2, 3, landed_at=at("2024-02-06"), arr_delay=16)
    assert_rows(
        run(queries.month_restatements, rows), (2024, 1, "C1", 1, 4, 100, 25, 2)
    )


def test_duplicate_lookup_keys_multiply_join_fan_out(run):
    lookups = {
        "origin_airports": airports(*[("AAA", "A")] * 2),
        "dest_airports": airports(*[("BBB", "B")] * 3),
    }
    rows = [
        make_flight(),
        make_flight(),
        make_flight(op_carrier="C2", origin=None, dest="ZZZ"),
    ]
    expected = (2024, 1, "C1", 2, 1, 6, 12, False), (2024, 1, "C2", 1, 1, 1, 1, True)
    assert_rows(run(queries.reconcile_gold_totals, rows, **lookups), *expected)


def test_redelivered_event_is_not_counted_as_rewrite(run):
    first_date = "2024-01-01"
    events = [
        *[make_notice(1, first_date)] * 2,
        make_notice(2, "2024-01-02", file_id=0),
        make_notice(3, first_date, file_id=0),
    ]
    events += [
        make_notice(4, first_date, file_id=9),
        make_notice(5, first_date, file_id=None),
    ]
    assert_rows(
        run(
            queries.delivery_reconciliation,
            flights("file_id", 1, 1, 2),
            upload_events=events,
            flight_files=files(""),
        ),
        (0, 0, True, 2, at(first_date), "rewritten"),
        (1, 2, False, 1, at(first_date), "ok"),
        (2, 1, False, 0, None, "unannounced"),
        (9, 0, False, 1, at(first_date), "no_data"),
    )


def test_delivery_lag_is_measured_in_calendar_days(run):
    rows = flights(
        "fl_date",
        "2024-01-07",
        "2024-01-05 23:59:59",
        "2023-12-07",
        "2023-12-06",
        "soon",
    )
    assert_rows(
        run(queries.delivery_lag, rows), ("C1", day("2024-01-01"), 4, 1, 31, 31, 1, 2)
    )


def test_duplicate_files_require_same_multiset_of_raw_records(run):
    rows = flights("dep_delay", 15, 15, None, file_id=9, landed_at=at("2024-01-01"))
    for file_id, delays in enumerate(
        [("", 15, 15), (15, None, None), (15, "15.0", None)]
    ):
        rows += flights("dep_delay", *delays, file_id=file_id)
    assert_rows(run(queries.resent_files, rows), (0, 9, 3))


def test_flight_versions_are_compared_numerically(run):
    rows = [
        *flights("arr_delay", 15, "15.0"),
        make_flight(file_id=2, arr_delay=None),
        *flights("fl_num", "01", None, None),
    ]
    assert_rows(
        run(queries.repeated_flights, rows),
        (day("2024-01-05"), "C1", "1", "AAA", "BBB", 3, 2, 2, True),
    )


def test_file_validation_returns_first_matching_status(run):
    contents = (
        csv_text([]),
        csv_text([], REQUIRED_COLUMNS[2:]) + "x",
        csv_text([]) + "x\n" + "," * 13,
        csv_text([make_flight(dest="a,b")]),
    )
    assert_rows(
        run(queries.validate_flight_files, flight_files=files(*contents)),
        (0, 13, 0, 0, 0, None, "empty"),
        (1, 11, 1, 1, 0, "fl_date,op_carrier", "missing_columns"),
        (2, 13, 2, 1, 1, None, "ragged"),
        (3, 13, 1, 0, 0, None, "ok"),
    )


def test_type_inference_requires_over_ninety_percent_match(run):
    text = "A,B,C\n" + "1,2,2024-01-01\n" * 9 + "x, 3e1 ,\n,x\n"
    expected = (
        ("a", 2, 10, 9, 0, "string"),
        ("b", 1, 11, 10, 0, "double"),
        ("c", 1, 9, 0, 9, "timestamp"),
    )
    assert_rows(
        run(queries.raw_schema_discovery, flight_files=files(text, "a")), *expected
    )


def test_quarantine_lists_all_reasons_in_order(run):
    rows = [
        make_flight(fl_num=1, fl_date="2024-01-06 23:59:59", dep_delay=-5, air_time=""),
        make_flight(fl_num=2, fl_date="2024-01-07", dest="AAA", air_time="-0"),
        make_flight(
            fl_num=3,
            fl_date="2023-02-30",
            origin="",
            dest="",
            taxi_in="7 min",
            o_prcp=-0.5,
        ),
    ]
    expected = ("2", "future_date,same_airport,zero_air_time"), (
        "3",
        "bad_date,missing_code,bad_number,negative_value",
    )
    assert_rows(
        run(queries.quarantine_bad_flights, rows).select("fl_num", "reasons"), *expected
    )


def test_equivalent_numeric_strings_count_as_one_distinct_value(run):
    result = run(
        queries.measure_profile,
        flights("taxi_in", 15, " 15.0", 0, "-0", None, "", " ", "12,5"),
    )
    assert_rows(
        result.filter("measure = 'taxi_in'"),
        (2024, 1, "C1", "taxi_in", 2, 4, 2, 2, 0, 15, 7.5),
    )


def test_lookup_coverage_reports_each_status(run):
    lookup = airports(
        ("A", "Alpha"),
        ("B", "Beta"),
        ("B", "Beta"),
        ("C", ""),
        ("d ", "Delta"),
        (None, "None"),
    )
    assert_rows(
        run(
            queries.lookup_coverage,
            flights("origin", *"ABD", None),
            origin_airports=lookup,
        ).filter("lookup = 'origin'"),
        ("origin", "A", 1, 1, 1, "ok", None),
        ("origin", "B", 1, 2, 1, "repeated", None),
        ("origin", "C", 0, 1, 0, "unnamed", None),
        ("origin", "D", 1, 0, 0, "unmatched", "d "),
        ("origin", "d ", 0, 1, 1, "unused", None),
    )


def test_reporting_gap_excludes_adjacent_reported_dates(run):
    rows = flights("fl_date", "2024-02-27", "2024-03-01", "2024-03-02")
    rows += flights("fl_date", "2024-02-29", "2024-03-01", op_carrier="C2")
    assert_rows(
        run(queries.reporting_gaps, rows),
        ("C1", day("2024-02-28"), day("2024-02-29"), 2, 1),
    )


def test_outliers_deviate_over_thirty_minutes_from_interpolated_median(run):
    result = run(
        queries.air_time_outliers, flights("air_time", 71, 98, 100, 102, 105, 131.5)
    )
    assert_rows(
        result.select("air_time", "route_median", "route_mad"), (131.5, 101, 3.5)
    )


def test_air_time_imputation_prefers_same_route_over_reverse_route(run):
    rows = [*flights("air_time", 40, 80, -1, op_carrier="C2"), make_flight(air_time=0)]
    rows += [
        make_flight(origin="BBB", dest="AAA", air_time=None),
        make_flight(dest=None, air_time=-5),
    ]
    assert_rows(
        run(queries.repair_bottleneck_scores, rows).select(
            "dest", "usual_air_time", "basis", "repaired_bottleneck"
        ),
        ("BBB", 60, "route", 0.25),
        ("AAA", 60, "reverse", 0.25),
        (None, None, "none", None),
    )


def test_corrected_metrics_use_only_latest_record_per_flight(run):
    rows = [
        *flights("fl_num", 1, 1, 2),
        make_flight(landed_at=at("2024-02-01"), arr_delay=16),
    ]
    assert_rows(run(queries.duplicate_impact, rows), (2024, 1, "C1", 4, 2, 85, 70))


def test_flow_imbalance_requires_gap_of_five_flights_and_twenty_percent(run):
    traffic = {"A": (25, 20), "B": (26, 21), "C": (0, 4)}
    rows = [
        make_flight(origin=code, dest=None)
        for code, (departures, _) in traffic.items()
        for _ in range(departures)
    ]
    rows += [
        make_flight(origin=None, dest=code)
        for code, (_, arrivals) in traffic.items()
        for _ in range(arrivals)
    ]
    assert_rows(
        run(queries.airport_flow_imbalance, rows), (2024, 1, "C1", "A", 25, 20, 20)
    )


def test_weather_is_imputed_from_same_day_or_within_three_days(run):
    readings = ("01", 4), ("01", None), ("04", None), ("05", None)
    rows = [
        make_flight(fl_date=f"2024-01-{day_of_month}", o_prcp=prcp)
        for day_of_month, prcp in readings
    ]
    assert_rows(
        run(queries.weather_substitutes, rows),
        ("AAA", day("2024-01-01"), "prcp", 1, 4, "day"),
        ("AAA", day("2024-01-04"), "prcp", 1, 4, "nearby"),
        ("AAA", day("2024-01-05"), "prcp", 1, None, "none"),
    )
