"""Check the coverage of the manually maintained lookup tables and how their errors affect the totals."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, lower, trim, when

from airledger.columns import CARRIER_MONTH_KEYS, ROUTE_MONTH_KEYS
from airledger.functions.punctuality import row_count
from airledger.operators.naming import Lookups
from airledger.operators.quantiles import value_counts
from airledger.operators.summary import sum_by_keys

# Maps each code column to the label used for its lookup in reports.
_LOOKUP_LABELS = {"origin": "origin", "dest": "dest", "op_carrier": "carrier"}


def check_lookup_coverage(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return a coverage status per lookup and code, for codes found in the lookup or the flights.

    For an unmatched code, ``suggested_code`` is a lookup code that differs from it only in case
    or leading and trailing spaces.
    """
    lookup_stats = (
        _entries(lookups)
        .filter("code IS NOT NULL")
        .groupBy("lookup", "code")
        .agg(
            row_count().alias("lookup_rows"),
            count_distinct("name").alias("distinct_names"),
        )
    )
    codes = (
        _count_flights_by_code(raw)
        .join(lookup_stats, ["lookup", "code"], "full")
        .fillna(0)
    )
    is_unmatched = col("lookup_rows") == 0
    status = (
        when(is_unmatched, "unmatched")
        .when(col("lookup_rows") > 1, "repeated")
        .when(col("distinct_names") == 0, "unnamed")
        .when(col("flights") == 0, "unused")
        .otherwise("ok")
    )
    normalized_code_window = Window.partitionBy("lookup", lower(trim("code")))
    suggested_code = F.min(when(~is_unmatched, col("code"))).over(
        normalized_code_window
    )
    return codes.withColumns(
        {"status": status, "suggested_code": when(is_unmatched, suggested_code)}
    )


def count_lookup_usage(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return every lookup entry with the number of flights that match its code."""
    return (
        _entries(lookups)
        .join(_count_flights_by_code(raw), ["lookup", "code"], "left")
        .fillna(0)
    )


def reconcile_totals(flights: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare raw and published flight counts by carrier and month.

    They differ when a duplicate lookup code causes join fan-out in the published table.
    """
    route_counts = value_counts(flights, *ROUTE_MONTH_KEYS)
    raw = route_counts.selectExpr(
        *CARRIER_MONTH_KEYS, "flights AS raw_flights", "1 AS route_groups"
    )
    published = customers.selectExpr(
        *CARRIER_MONTH_KEYS, "1 AS published_rows", "total_flights AS published_flights"
    )
    combined = raw.unionByName(published, allowMissingColumns=True)
    totals = sum_by_keys(combined, CARRIER_MONTH_KEYS).fillna(
        0, combined.drop(*CARRIER_MONTH_KEYS).columns
    )
    return totals.withColumn("balanced", col("published_flights") == col("raw_flights"))


def _entries(lookups: Lookups) -> DataFrame:
    labelled_lookups = (
        lookup.select(lit(_LOOKUP_LABELS[column]).alias("lookup"), "code", "name")
        for column, lookup in lookups._asdict().items()
    )
    return reduce(DataFrame.unionByName, labelled_lookups)


def _count_flights_by_code(raw: DataFrame) -> DataFrame:
    """Count ``flights`` by ``lookup`` and ``code`` for all three lookups in one scan."""
    codes = raw.select(
        *(col(column).alias(label) for column, label in _LOOKUP_LABELS.items())
    )
    return value_counts(
        codes.unpivot([], codes.columns, "lookup", "code").filter("code != ''"),
        "lookup",
        "code",
    )
