"""Entry points that run the data quality checks over a folder of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import ROUTE_COLUMNS
from airledger.functions.parsing import empty_as_null
from airledger.operators.file_lines import split_and_rebalance_files
from airledger.plans.gold import CUSTOMERS_TABLE, build_customers
from airledger.quality import (
    air_time,
    deliveries,
    files,
    lookups,
    records,
    repeats,
    weather,
)
from airledger.sources.parquet import write_table
from airledger.sources.scratch import Scratch
from airledger.sources.tables import read_flights, read_lookups, read_table


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files with upload events, flagging files without events and events without data."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("flights", "flight_files", "upload_events")
    )
    return deliveries.reconcile_deliveries(*tables)


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's lag between flight date and ingestion."""
    return deliveries.lag(read_flights(spark, data_dir))


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving rows changed each carrier's monthly on-time performance after its first report."""
    return deliveries.compute_restatements(read_flights(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a carrier reported no flights."""
    return deliveries.find_reporting_gaps(read_flights(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were re-uploaded under a new name."""
    return repeats.find_duplicate_files(read_table(spark, data_dir, "flights"))


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with multiple rows, either exact duplicates or conflicting versions."""
    return repeats.repeated_flights(read_flights(spark, data_dir))


def validate_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered CSV file for missing columns and records with the wrong field count."""
    return files.validate_files(_read_file_lines(spark, data_dir), "file_id")


def raw_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in the delivered CSV files with their inferred types."""
    return files.discover_schema(_read_file_lines(spark, data_dir), "file_id")


def quarantine_bad_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid flights to separate scratch partitions and return the invalid ones with reasons."""
    result = records.quarantine(
        read_table(spark, data_dir, "flights"), Scratch(spark).child("screened")
    )
    output_cols = (
        empty_as_null(name).alias(name)
        for name in ("fl_date", "op_carrier", "fl_num", *ROUTE_COLUMNS)
    )
    return result.quarantined.select("file_id", *output_cols, "reasons")


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by carrier and month, counting the values excluded from the published averages."""
    return records.profile_measures(read_table(spark, data_dir, "flights"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unmatched, duplicate, unnamed and unused lookup codes, with the number of flights affected."""
    return lookups.check_lookup_coverage(
        read_table(spark, data_dir, "flights"), read_lookups(spark, data_dir)
    )


def reconcile_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers table and reconcile its totals with the raw rows."""
    customers = build_customers(
        read_table(spark, data_dir, "flights"), read_lookups(spark, data_dir)
    )
    published = write_table(customers, Scratch(spark).child(CUSTOMERS_TABLE))
    return lookups.reconcile_totals(read_flights(spark, data_dir), published)


def air_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose air time is an outlier for their route."""
    return air_time.find_outliers(read_flights(spark, data_dir))


def repair_bottleneck_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute bottleneck scores for summary rows whose air time is missing or non-positive."""
    return air_time.repair_bottlenecks(read_flights(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates and corrections distort each carrier's monthly flight count and reliability."""
    return repeats.compute_duplicate_impact(read_flights(spark, data_dir))


def airport_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports where a carrier's departure and arrival counts differ enough to suggest missing records."""
    return deliveries.find_flow_imbalances(read_flights(spark, data_dir))


def weather_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather readings from other flights at the same airport."""
    return weather.compute_imputed_readings(read_flights(spark, data_dir))


def _read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_and_rebalance_files(
        read_table(spark, data_dir, "flight_files"), ["file_id"], "csv_text"
    )
