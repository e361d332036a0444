"""Queries and extracts served from the published catalog tables, without rescanning the raw flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, grouping, grouping_id, when

from airledger.columns import ROUTE_MONTH_KEYS
from airledger.functions.scores import SCORES
from airledger.operators.naming import NAME_COLUMNS
from airledger.operators.summary import ON_TIME_PERCENTS
from airledger.plans.gold import AIRLINE_TABLE, CUSTOMERS_TABLE
from airledger.sources.catalog import DATABASE, quoted, read_catalog_table
from airledger.sources.parquet import write_table

# A duplicate lookup code fans out its groups in the published table; DISTINCT deduplicates them.
CARRIER_YEARLY_SQL = """
    SELECT year, op_carrier,
           count(*) AS route_months,
           sum(total_flights) AS flights,
           sum(health * total_flights) / sum(total_flights) FILTER (WHERE health IS NOT NULL) AS avg_health
    FROM (
        SELECT DISTINCT year, month, op_carrier, origin, dest, total_flights, operational_health_score AS health
        FROM IDENTIFIER(:airline)
    )
    GROUP BY year, op_carrier
"""

# Dashboard extracts and their grains, keyed by source table.
EXTRACTS = {
    AIRLINE_TABLE: {
        "network_by_month": ("year", "month"),
        "carrier_by_month": ("year", "month", "op_carrier"),
        "origin_by_month": ("year", "month", "origin"),
    },
    CUSTOMERS_TABLE: {
        "destination_by_month": ("year", "month", "dest"),
        "route_by_year": ("year", "origin", "dest"),
        "route_carrier_by_year": ("year", "origin", "dest", "op_carrier"),
    },
}
_DASHBOARD_METRICS = (*ON_TIME_PERCENTS, "avg_dep_delay", "avg_arr_delay", *SCORES)


def run_query(spark: SparkSession, sql: str, database: str = DATABASE) -> DataFrame:
    """Run SQL with ``IDENTIFIER(:airline)`` and ``IDENTIFIER(:customers)`` bound to the published tables."""
    return spark.sql(
        sql,
        args={
            table: quoted(database, table) for table in (AIRLINE_TABLE, CUSTOMERS_TABLE)
        },
    )


def write_dashboard_extracts(
    spark: SparkSession, location: str, database: str = DATABASE
) -> DataFrame:
    """Write each of ``EXTRACTS`` to an ``extract=NAME`` partition in a new ``location`` and return their union.

    Metrics are averages of the published values weighted by flight count, so the on-time percentages are
    exact. Columns outside an extract's grain are null, as are scores in extracts of the customers table.
    """
    airline_extracts, customer_extracts = (
        _roll_up(read_catalog_table(spark, table, database), grains)
        for table, grains in EXTRACTS.items()
    )
    return write_table(
        airline_extracts.unionByName(customer_extracts, allowMissingColumns=True),
        location,
        ["extract"],
    )


def _roll_up(published: DataFrame, grains: dict[str, tuple[str, ...]]) -> DataFrame:
    """Aggregate a table to every grain in a single pass using grouping sets."""
    metric_cols = [name for name in _DASHBOARD_METRICS if name in published.columns]
    name_aggs = [F.min(name).alias(name) for name in NAME_COLUMNS.values()]
    deduplicated = published.groupBy(
        *ROUTE_MONTH_KEYS, "total_flights", *metric_cols
    ).agg(*name_aggs)
    extract_name = coalesce(
        *(
            when(grouping_id() == _grouping_id(grain), name)
            for name, grain in grains.items()
        )
    )
    return deduplicated.groupingSets(list(grains.values()), *ROUTE_MONTH_KEYS).agg(
        *(
            when(grouping(code) == 0, F.min(name)).alias(name)
            for code, name in NAME_COLUMNS.items()
        ),
        count("*").alias("route_months"),
        F.sum("total_flights").alias("flights"),
        *map(_weighted_mean, metric_cols),
        extract_name.alias("extract"),
    )


def _grouping_id(grain: tuple[str, ...]) -> int:
    return sum(
        1 << bit
        for bit, key in enumerate(reversed(ROUTE_MONTH_KEYS))
        if key not in grain
    )


def _weighted_mean(name: str) -> Column:
    return expr(
        f"sum({name} * total_flights) / sum(if({name} IS NULL, NULL, total_flights)) AS {name}"
    )
