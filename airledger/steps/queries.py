"""Queries that expose each step of the refresh, run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.columns import CODE_COLUMNS, MEASURE_COLUMNS, ROUTE_MONTH_KEYS
from airledger.functions import scores
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.operators.naming import attach_name
from airledger.operators.scoring import add_scores
from airledger.operators.summary import ON_TIME_PERCENTS, TIMING_MEANS, WEATHER_MEANS
from airledger.plans.queries import route_summary
from airledger.quality.lookups import count_lookup_usage
from airledger.sources.parquet import replace_table
from airledger.sources.scratch import Scratch
from airledger.sources.tables import read_flights, read_lookups, read_table

_ROW_KEYS = ("file_id", "fl_num", *CODE_COLUMNS)
_DELAY_MEANS = ("avg_dep_delay", "avg_arr_delay")
_TAXI_MEANS = ("avg_taxi_out", "avg_taxi_in")


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's raw date string and parsed timestamp."""
    raw_df = read_table(spark, data_dir, "flights").withColumn(
        "date_text", col("fl_date")
    )
    return cast_and_flag_flights(raw_df).select(*_ROW_KEYS, "date_text", "fl_date")


def flight_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month under which each flight is aggregated."""
    return read_flights(spark, data_dir).select(
        *_ROW_KEYS, "flight_date", "year", "month"
    )


def typed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's nine measures, cast to numeric types."""
    return read_flights(spark, data_dir).select(*_ROW_KEYS, *MEASURE_COLUMNS)


def departure_on_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's departure delay and on-time flag."""
    return read_flights(spark, data_dir).select(*_ROW_KEYS, "dep_delay", "on_time_dep")


def arrival_on_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's arrival delay and on-time flag."""
    return read_flights(spark, data_dir).select(*_ROW_KEYS, "arr_delay", "on_time_arr")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count per month, route and carrier, including duplicate rows."""
    return route_summary(spark, data_dir).select(*ROUTE_MONTH_KEYS, "total_flights")


def route_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delays, taxi times and air time per month, route and carrier."""
    return route_summary(spark, data_dir).select(*ROUTE_MONTH_KEYS, *TIMING_MEANS)


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time departure and arrival percentages per month, route and carrier."""
    return route_summary(spark, data_dir).select(*ROUTE_MONTH_KEYS, *ON_TIME_PERCENTS)


def route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean precipitation and wind at origin and destination per month, route and carrier."""
    return route_summary(spark, data_dir).select(*ROUTE_MONTH_KEYS, *WEATHER_MEANS)


def lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup entries used in the joins, with the number of flights matching each."""
    return count_lookup_usage(
        read_table(spark, data_dir, "flights"), read_lookups(spark, data_dir)
    )


def origin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route summary enriched with the origin airport name."""
    return attach_name(
        route_summary(spark, data_dir), read_lookups(spark, data_dir).origin, "origin"
    )


def airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route summary with both airport names; adding the airline name yields the customers table."""
    return attach_name(
        origin_names(spark, data_dir), read_lookups(spark, data_dir).dest, "dest"
    )


def score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means used as scoring inputs, with nulls filled."""
    mean_cols = (
        scores.scored_mean(name).alias(f"avg_{name}") for name in MEASURE_COLUMNS
    )
    return route_summary(spark, data_dir).select(*ROUTE_MONTH_KEYS, *mean_cols)


def friction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friction index and the four means it sums."""
    return _select_route_scores(
        spark, data_dir, *_DELAY_MEANS, *_TAXI_MEANS, scores.FRICTION
    )


def bottleneck_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottleneck score and the taxi and air times it compares."""
    return _select_route_scores(
        spark, data_dir, *_TAXI_MEANS, "avg_air_time", scores.BOTTLENECK
    )


def reliability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliability score and the two on-time percentages it combines."""
    return _select_route_scores(spark, data_dir, *ON_TIME_PERCENTS, scores.RELIABILITY)


def weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather disruption index and the four means it sums."""
    return _select_route_scores(spark, data_dir, *WEATHER_MEANS, scores.DISRUPTION)


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health score and its four component scores."""
    return _select_route_scores(spark, data_dir, *scores.SCORES)


def stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route counts, overwrite them with the full summary, and return the stored table."""
    table_path = Scratch(spark).child("summary")
    replace_table(route_counts(spark, data_dir), table_path)
    return replace_table(route_summary(spark, data_dir), table_path)


def _select_route_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return add_scores(route_summary(spark, data_dir)).select(
        *ROUTE_MONTH_KEYS, *columns
    )
