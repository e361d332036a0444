"""Row-level validation and profiling of measure columns."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    expr,
    least,
    month,
    try_divide,
    when,
    year,
)

from airledger.columns import (
    CARRIER_MONTH_KEYS,
    CODE_COLUMNS,
    MEASURE_COLUMNS,
    WEATHER_COLUMNS,
)
from airledger.functions.dates import utc_day
from airledger.functions.parsing import empty_as_null, iso_date, number
from airledger.operators.quantiles import value_counts
from airledger.session import preferring
from airledger.sources.parquet import write_table

_NON_NEGATIVE_COLUMNS = ("taxi_out", "taxi_in", "air_time", *WEATHER_COLUMNS)


class ValidationResult(NamedTuple):
    """Accepted and quarantined rows, read back from their output partitions."""

    accepted: DataFrame
    quarantined: DataFrame


def add_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules that each raw flight fails."""
    flight_date = iso_date("fl_date")
    measures = {name: number(name) for name in MEASURE_COLUMNS}
    rules = {
        "bad_date": flight_date.isNull(),
        "future_date": flight_date > utc_day("landed_at"),
        "missing_code": reduce(
            operator.or_, (empty_as_null(name).isNull() for name in CODE_COLUMNS)
        ),
        "same_airport": empty_as_null("origin") == col("dest"),
        "bad_number": reduce(
            operator.or_,
            (value.isNull() & (col(name) != "") for name, value in measures.items()),
        ),
        "negative_value": least(*(measures[name] for name in _NON_NEGATIVE_COLUMNS))
        < 0,
        "zero_air_time": measures["air_time"] == 0,
    }
    return raw.withColumn(
        "reasons",
        concat_ws(
            ",", *(when(is_violated, name) for name, is_violated in rules.items())
        ),
    )


def quarantine(raw: DataFrame, location: str) -> ValidationResult:
    """Write each raw row as received to ``verdict=accepted`` or ``verdict=quarantined`` in a new ``location``.

    Both partitions come from a single write with no shuffle, so each row ends up in exactly one of them.
    """
    validated = add_rejection_reasons(raw).withColumn(
        "verdict", expr("if(reasons = '', 'accepted', 'quarantined')")
    )
    # Concurrent writers keep a file open per output partition, so tasks can skip the sort before writing.
    with preferring(
        raw.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        written = write_table(validated, location, ["verdict"])
    return ValidationResult(
        accepted=written.filter("verdict = 'accepted'").drop("verdict", "reasons"),
        quarantined=written.filter("verdict = 'quarantined'").drop("verdict"),
    )


def profile_measures(raw: DataFrame) -> DataFrame:
    """Profile missing, numeric and unparseable values by month, carrier and measure.

    Identical strings are counted first and parsed once per group, which avoids most of the parsing cost.
    """
    with_date = raw.select(
        iso_date("fl_date").alias("day"),
        empty_as_null("op_carrier").alias("op_carrier"),
        *MEASURE_COLUMNS
    )
    with_keys = with_date.withColumns({"year": year("day"), "month": month("day")})
    text_counts = value_counts(
        with_keys.unpivot(CARRIER_MONTH_KEYS, MEASURE_COLUMNS, "measure", "text"),
        *CARRIER_MONTH_KEYS,
        "measure",
        "text"
    )
    parsed = text_counts.withColumns(
        {"text": empty_as_null("text"), "value": number("text")}
    )
    numeric_count = expr("sum(if(value IS NULL, 0, flights))")
    return parsed.groupBy(*CARRIER_MONTH_KEYS, "measure").agg(
        expr("sum(if(text IS NULL, flights, 0)) AS missing_values"),
        numeric_count.alias("number_values"),
        expr("sum(if(text IS NOT NULL AND value IS NULL, flights, 0)) AS junk_values"),
        count_distinct("value").alias("distinct_numbers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        try_divide(expr("sum(value * flights)"), numeric_count).alias("avg_value"),
    )
