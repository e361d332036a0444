"""Convert raw string records to typed flights."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, month, year

from airledger.columns import CODE_COLUMNS, MEASURE_COLUMNS
from airledger.functions.parsing import (
    empty_as_null,
    iso_date,
    parse_iso_timestamp,
    date_range_prefilter,
    number,
    normalize_to_iso_date,
)
from airledger.functions.punctuality import on_time
from airledger.rules import STANDARD_RULES, Rules


def cast_and_flag_flights(
    raw_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Cast raw flight records and add on-time flags, in batch or streaming. No rows are dropped or merged.

    ``fl_date`` becomes a UTC timestamp and the measures become doubles. Codes are unchanged, except
    that empty strings become null. Adds ``flight_date``, ``year``, ``month``, ``on_time_dep``
    and ``on_time_arr``. Spark reads and parses only the columns used downstream.
    """
    if rules.date_format:
        raw_df = raw_df.withColumn(
            "fl_date", normalize_to_iso_date("fl_date", rules.date_format)
        )
    identifier_columns = [
        name for name in raw_df.columns if name in (*CODE_COLUMNS, "fl_num")
    ]
    typed_df = raw_df.withColumns(
        {
            "fl_date": parse_iso_timestamp("fl_date"),
            "flight_date": iso_date("fl_date"),
            **{name: empty_as_null(name) for name in identifier_columns},
            **{name: number(name) for name in MEASURE_COLUMNS},
        }
    )
    return typed_df.withColumns(
        {
            "year": year("flight_date"),
            "month": month("flight_date"),
            "on_time_dep": on_time(
                "dep_delay", rules.on_time_minutes, whole_minutes=rules.whole_minutes
            ),
            "on_time_arr": on_time(
                "arr_delay", rules.on_time_minutes, whole_minutes=rules.whole_minutes
            ),
        }
    )


def split_by_date(raw_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Return typed flights before ``cutoff``, and on or after it. Each scan prefilters most out-of-range rows."""
    before_df = cast_and_flag_flights(
        raw_df.filter(date_range_prefilter("fl_date", before=cutoff.isoformat()))
    )
    since_df = cast_and_flag_flights(
        raw_df.filter(date_range_prefilter("fl_date", since=cutoff.isoformat()))
    )
    return before_df.filter(col("flight_date") < cutoff), since_df.filter(
        col("flight_date") >= cutoff
    )


def drop_nulls(flights: DataFrame, *columns: str) -> DataFrame:
    """Drop typed flights that have a null in any of ``columns``."""
    return keep(flights, " AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def keep(flights: DataFrame, condition: str) -> DataFrame:
    """Filter typed flights without predicate pushdown. Intended for a SQL ``condition`` that most rows meet.

    Spark would push a ``where`` below the parsing projection. The scan cannot use that predicate, and
    each value it references is then parsed twice, which makes a typical report about 25% slower.
    Exploding each row into zero or one rows gives the same result and is not pushed down.
    """
    return flights.withColumn(
        "_kept", expr(f"explode(if({condition}, array(true), NULL))")
    ).drop("_kept")
