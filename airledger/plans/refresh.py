"""Full refresh of the published tables from the raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.gold import (
    AIRLINE_TABLE,
    CUSTOMERS_TABLE,
    build_airline,
    build_customers,
)
from airledger.plans.publishing import Destination, publish, publish_folder
from airledger.rules import STANDARD_RULES, Rules
from airledger.sources.catalog import read_catalog_table
from airledger.sources.csv_files import RawFeed


def refresh(
    spark: SparkSession,
    feed: RawFeed,
    destination: Destination,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Rebuild both tables from all delivered files and return ``airline`` from the catalog.

    Missing or unreadable input raises before any output is modified. A rerun overwrites the tables.
    """
    feed.require_apart(spark, destination.folder)
    publish(
        build_customers(feed.flights(spark), feed.lookups(spark), rules),
        destination,
        rules.weights,
    )
    return read_catalog_table(spark, AIRLINE_TABLE, destination.database)


def refresh_folder(
    spark: SparkSession,
    feed: RawFeed,
    folder: str,
    table: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Rebuild only ``folder/table`` and read it back, for consumers that do not use a catalog."""
    feed.require_apart(spark, folder)
    build = {CUSTOMERS_TABLE: build_customers, AIRLINE_TABLE: build_airline}[table]
    return publish_folder(
        build(feed.flights(spark), feed.lookups(spark), rules), f"{folder}/{table}"
    )
