"""Estimation queries over landed tables. Sketches are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import CARRIER_MONTH_KEYS, ROUTE_COLUMNS
from airledger.estimates import hot_spots, intervals, sampling, sketches
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.sources.parquet import write_table
from airledger.sources.scratch import Scratch
from airledger.sources.tables import read_flights, read_table


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and yearly arrival delay percentiles per destination from stored sketches."""
    monthly_sketches = sketches.sketch_delays(read_flights(spark, data_dir))
    return sketches.delay_quantiles(
        write_table(monthly_sketches, Scratch(spark).child("delay_sketches"))
    )


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flights per carrier, by landing month and overall, from stored sketches."""
    monthly_sketches = sketches.sketch_identities(read_flights(spark, data_dir))
    return sketches.distinct_flights(
        write_table(monthly_sketches, Scratch(spark).child("flight_sketches"))
    )


def approx_late_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route and carrier combinations with more than 0.1 percent of all late arrivals."""
    return hot_spots.find_late_hot_spots(read_flights(spark, data_dir))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted one-percent sample of flights, stratified by carrier and month."""
    detail_columns = (
        "file_id",
        "flight_date",
        "fl_num",
        *ROUTE_COLUMNS,
        "dep_delay",
        "arr_delay",
    )
    keyed_flights = read_table(spark, data_dir, "flights").withColumn(
        "row_key", sampling.physical_row_key()
    )
    flights = cast_and_flag_flights(keyed_flights).select(
        *CARRIER_MONTH_KEYS, *detail_columns, "row_key"
    )
    sample = sampling.stratified_sample(flights, CARRIER_MONTH_KEYS, "row_key")
    return sample.select(*CARRIER_MONTH_KEYS, "stratum_rows", "weight", *detail_columns)


def reliability_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95 percent bootstrap confidence interval for each carrier's monthly reliability."""
    return intervals.bootstrap_reliability_intervals(read_flights(spark, data_dir))
