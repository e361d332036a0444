"""A fault-injection drill showing that a failed refresh does not affect readers of a given store and catalog."""

from functools import reduce

from pyspark.sql import DataFrame

from airledger.operators.naming import Lookups
from airledger.plans.gold import AIRLINE_TABLE, CUSTOMERS_TABLE, build_customers
from airledger.plans.publishing import Destination, publish
from airledger.sources.catalog import read_catalog_table
from airledger.sources.scratch import snapshot


class InjectedFailure(RuntimeError):
    """Raised deliberately to interrupt a refresh during the drill."""


def simulate_refresh_failure(
    initial_raw: DataFrame,
    updated_raw: DataFrame,
    lookups: Lookups,
    destination: Destination,
) -> DataFrame:
    """Publish ``initial_raw``, fail a refresh with ``updated_raw`` between the two table writes, then rerun it.

    Returns the ``row_count`` and ``flights`` visible to readers of each table after each ``stage``:
    ``first``, ``failed`` and ``rerun``. With a standby destination the first two are equal.
    """
    stage_counts = []

    def record_counts(stage: str) -> None:
        table_counts = (
            read_catalog_table(
                initial_raw.sparkSession, table, destination.database
            ).selectExpr(
                f"'{stage}' AS stage",
                f"'{table}' AS table_name",
                "count(*) AS row_count",
                "zeroifnull(sum(total_flights)) AS flights",
            )
            for table in (CUSTOMERS_TABLE, AIRLINE_TABLE)
        )
        stage_counts.append(snapshot(reduce(DataFrame.unionByName, table_counts)))

    def inject_failure(table_name: str) -> None:
        raise InjectedFailure(f"stopped after writing {table_name}")

    publish(build_customers(initial_raw, lookups), destination)
    record_counts("first")
    customers = build_customers(updated_raw, lookups)
    try:
        publish(customers, destination, on_written=inject_failure)
    except InjectedFailure:
        record_counts("failed")
    publish(customers, destination)
    record_counts("rerun")
    return reduce(DataFrame.unionByName, stage_counts)
