"""Network analysis queries over a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.network import centrality, components, connections, journeys
from airledger.sources.tables import read_flights


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly airport centrality, which shows where a bottleneck would have the most impact."""
    return centrality.compute_airport_centrality(read_flights(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of each carrier's network per month."""
    return components.find_carrier_components(read_flights(spark, data_dir))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs per carrier and reachable airport pair."""
    return journeys.fewest_legs(read_flights(spark, data_dir))


def fastest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest itinerary for each airport pair by mean travel time, across all carriers."""
    return journeys.find_fastest_journeys(read_flights(spark, data_dir))


def one_stop_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most punctual one-stop connection for each airport pair with no regular nonstop service."""
    return connections.find_one_stop_options(read_flights(spark, data_dir))
