"""Network edges (legs) and the size threshold between in-memory and distributed processing.

Flights aggregate to one leg per route regardless of volume, and there are fewer than 100,000
airline routes worldwide. At that size, iterative joins are dominated by job scheduling overhead,
so each network whose measured size is small is processed in a single task, with networks running
in parallel. Larger networks use distributed joins, which give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.operators.cleaning import drop_nulls
from airledger.operators.quantiles import value_counts
from airledger.operators.summary import sum_by_keys

# Limits a single task's memory use to a few hundred megabytes in the worst case.
MAX_LEGS_PER_TASK = 1_000_000


def filter_valid_legs(flights: DataFrame) -> DataFrame:
    """Return the flights whose origin and destination are non-null and different."""
    return flights.filter("origin != dest")


def count_legs(flights: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Count flights per ``origin`` and ``dest`` within each network identified by ``network_keys``."""
    return value_counts(
        drop_nulls(filter_valid_legs(flights), *network_keys),
        *network_keys,
        "origin",
        "dest",
    )


def extract_airports(legs: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Return each origin or destination ``airport`` in ``legs`` with its total ``departures`` per network."""
    endpoints = legs.selectExpr(
        *network_keys, "stack(2, origin, flights, dest, 0L) AS (airport, departures)"
    )
    return sum_by_keys(endpoints, [*network_keys, "airport"])
