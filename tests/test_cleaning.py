"""Tests for date and number parsing and on-time flags. The malformed values are synthetic."""

from datetime import date

import pytest

from airledger.operators.cleaning import cast_and_flag_flights
from airledger.rules import Rules
from tests.tables import at, make_flight, raw_flights


def read(spark, input_column, values, output_column, rules=Rules()):
    raw_df = raw_flights(
        spark,
        [
            make_flight(file_id=index, **{input_column: value})
            for index, value in enumerate(values)
        ],
    )
    return (
        cast_and_flag_flights(raw_df, rules)
        .orderBy("file_id")
        .toArrow()[output_column]
        .to_pylist()
    )


@pytest.fixture(params=["spark", "foreign_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_parses_supported_numeric_formats(session):
    values = ["15", "15.0", " 15 ", "+15", "1.50000e+01", "15.", ".15E2"]
    assert read(session, "air_time", values, "air_time") == [15.0] * len(values)


def test_invalid_numbers_parse_to_null(session):
    values = [
        None,
        "",
        " ",
        "NA",
        "T",
        "12,5",
        "7 min",
        "--",
        ".",
        "1e",
        "1_000",
        "0x10",
        "NaN",
        "-inf",
        "7d",
        "１５",
    ]
    assert read(session, "air_time", values, "air_time") == [None] * len(values)


def test_parses_dates_as_utc(session):
    values = [
        "2024-03-10",
        " 2024-03-10 ",
        "2024-03-10 02:30:00",
        "2024-03-31T23:59:59",
    ]
    assert read(session, "fl_date", values, "fl_date") == [
        at(value.strip()) for value in values
    ]
    assert read(session, "fl_date", values, "month") == [3, 3, 3, 3]


@pytest.mark.parametrize("result", ["fl_date", "flight_date", "year"])
def test_invalid_dates_parse_to_null(session, result):
    values = [
        None,
        "",
        "1/5/2023",
        "10/15/2023",
        "2023-02-30",
        "2023-13-01",
        "2023/01/05",
        "15-01-2023",
        "2023",
    ]
    values += [
        "1700000000",
        "2023-01-05 noon",
        "2023-01-05 24:00:00",
        "2023-01-05 at night",
        "2023-01-05_10:00:00",
    ]
    assert read(session, "fl_date", values, result) == [None] * len(values)


def test_parses_custom_date_format_in_addition_to_iso(session):
    values = ["1/5/2023", "2023-01-06", "2/30/2023", "soon"]
    expected = [date(2023, 1, 5), date(2023, 1, 6), None, None]
    assert (
        read(session, "fl_date", values, "flight_date", Rules(date_format="M/d/yyyy"))
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(), [1, 1, 0, 0, 0, 0]),
        (Rules(whole_minutes=True), [1, 1, 1, 0, 0, 0]),
        (Rules(on_time_minutes=0), [1, 0, 0, 0, 0, 0]),
    ],
)
def test_on_time_boundary(spark, rules, expected):
    values = ["-20", "15", "15.5", "16", None, "NA"]
    assert read(spark, "dep_delay", values, "on_time_dep", rules) == expected
    assert read(spark, "arr_delay", values, "on_time_arr", rules) == expected
