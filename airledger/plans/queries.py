"""End-to-end trial runs of the publishing jobs over a folder of landed tables.

Output goes to a scratch folder that lasts for the lifetime of the application. Jobs that publish
point the tables of ``database`` at that folder. By default they never repoint production tables: they
use the default database only if it has none, and ``TRIAL_DATABASE`` otherwise. Jobs that replay history
process the flights in ``landed_at`` order.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.columns import RECORD_COLUMNS, ROUTE_MONTH_KEYS
from airledger.operators.joins import join_groups
from airledger.operators.summary import summarize
from airledger.plans import serving
from airledger.plans.backfill import backfill, overwrite_summary, get_summary_table
from airledger.plans.changes import get_changes_since
from airledger.plans.corrections import CurrentFlightsTable
from airledger.plans.drill import simulate_refresh_failure
from airledger.plans.gold import (
    AIRLINE_TABLE,
    CUSTOMERS_TABLE,
    build_airline,
    build_customers,
)
from airledger.plans.incremental import RouteTotals, merge_deliveries
from airledger.plans.publishing import Destination, publish
from airledger.sources.catalog import (
    DATABASE,
    describe_columns,
    read_catalog_table,
    get_table_location,
)
from airledger.sources.scratch import Scratch, is_scratch
from airledger.sources.tables import read_flights, read_lookups, read_table

TRIAL_DATABASE = "airledger_trial"


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed flight rows, with on-time flags, that feed the summary."""
    return read_flights(spark, data_dir).select(
        "file_id", *RECORD_COLUMNS, "year", "month", "on_time_dep", "on_time_arr"
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time performance, taxi time, air time and weather by month, route and carrier."""
    return summarize(read_flights(spark, data_dir))


def customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers table: the summary enriched with airport and airline names."""
    return build_customers(
        read_table(spark, data_dir, "flights"), read_lookups(spark, data_dir)
    )


def airline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline table: the enriched summary with its five scores."""
    return build_airline(
        read_table(spark, data_dir, "flights"), read_lookups(spark, data_dir)
    )


def publish_and_describe_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish both tables and list their columns as reported by the catalog."""
    database = _publish_trial(spark, data_dir, database)
    return describe_columns(spark, CUSTOMERS_TABLE, database).unionByName(
        describe_columns(spark, AIRLINE_TABLE, database)
    )


def catalog_sql_carrier_years(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish both tables and query each carrier's yearly flight volume and health score with SQL."""
    database = _publish_trial(spark, data_dir, database)
    return serving.run_query(spark, serving.CARRIER_YEARLY_SQL, database)


def publish_and_query_customers(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish both tables and query the customers table with SQL."""
    database = _publish_trial(spark, data_dir, database)
    return serving.run_query(spark, "SELECT * FROM IDENTIFIER(:customers)", database)


def build_dashboard_extracts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish both tables and build the operations dashboard extracts from them."""
    database = _publish_trial(spark, data_dir, database)
    return serving.write_dashboard_extracts(
        spark, Scratch(spark).child("dashboard"), database
    )


def refresh_after_failure(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_refresh: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Report what readers see before a refresh that fails midway, after the failure, and after the rerun."""
    raw = read_table(spark, data_dir, "flights")
    initial_batch, _ = _split_by_landing_time(raw, first_refresh)
    return simulate_refresh_failure(
        initial_batch,
        raw,
        read_lookups(spark, data_dir),
        _create_scratch_destination(spark, database),
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_refresh: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the airline table after an incremental merge, with the number of flights added per group."""
    lookups = read_lookups(spark, data_dir)
    destination = _create_scratch_destination(spark, database)
    route_totals = RouteTotals(spark, Scratch(spark).child("totals"))
    for batch in _split_by_landing_time(
        read_table(spark, data_dir, "flights"), first_refresh
    ):
        merge_deliveries(batch, lookups, route_totals, destination)
    return join_groups(
        read_catalog_table(spark, AIRLINE_TABLE, destination.database),
        route_totals.last_added(),
        ROUTE_MONTH_KEYS,
    )


def refresh_changes(
    spark: SparkSession,
    data_dir: str,
    last_refresh: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the airline table groups inserted or updated by deliveries since the last refresh."""
    return get_changes_since(read_flights(spark, data_dir), last_refresh)


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    stored_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
    months: tuple[int, int] = (202401, 202403),
) -> DataFrame:
    """Write the summary as of ``stored_at``, backfill a range of months, and return the result."""
    raw = read_table(spark, data_dir, "flights")
    table = get_summary_table(spark, Scratch(spark).child("summary"))
    initial_batch, _ = _split_by_landing_time(raw, stored_at)
    overwrite_summary(initial_batch, table)
    backfill(raw, table, *months)
    return table.read()


def upsert_flight_corrections(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the latest version of each flight after an initial load and an upsert of all later deliveries."""
    table = CurrentFlightsTable(spark, Scratch(spark).child("flights"))
    for batch in _split_by_landing_time(
        read_table(spark, data_dir, "flights"), first_load
    ):
        table.upsert(batch)
    return table.read()


def _publish_trial(spark: SparkSession, data_dir: str, database: str | None) -> str:
    destination = _create_scratch_destination(spark, database)
    publish(customers_table(spark, data_dir), destination)
    return destination.database


def _create_scratch_destination(
    spark: SparkSession, database: str | None
) -> Destination:
    if database is None:
        folders = (
            get_table_location(spark, table)
            for table in (AIRLINE_TABLE, CUSTOMERS_TABLE)
        )
        database = (
            DATABASE
            if all(folder is None or is_scratch(folder) for folder in folders)
            else TRIAL_DATABASE
        )
    return Destination(Scratch(spark).child("gold"), database)


def _split_by_landing_time(
    raw: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    landed_before = col("landed_at") < cutoff
    return raw.filter(landed_before), raw.filter(~landed_before)
