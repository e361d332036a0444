"""Aircraft and timetable queries, run on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.tables import read_legs
from airledger.timetable import delays, itineraries, queues, transfers


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's inherited and new delay, and the leg where the delay originated."""
    return delays.compute_delay_propagation(read_legs(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that arrive over 30 minutes late on most days for several consecutive months."""
    return delays.find_chronically_late_flights(read_legs(spark, data_dir))


def timetable_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest-arrival itinerary per day and airport pair, using feasible scheduled connections."""
    return itineraries.find_earliest_arrivals(read_legs(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often delays cause missed connections for each airline, and the resulting passenger wait times."""
    return transfers.missed_connections(read_legs(spark, data_dir))


def departure_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's mean taxi-out time by the number of aircraft already taxiing out."""
    return queues.compute_taxi_time_by_queue(read_legs(spark, data_dir))
