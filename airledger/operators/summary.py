"""The twelve summary metrics, computed directly from flights or from additive totals.

Counts and sums are partially aggregated before the shuffle, so a skewed route with a third of all
flights shuffles no more rows than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.columns import (
    MEASURE_COLUMNS,
    ROUTE_MONTH_KEYS,
    TIMING_COLUMNS,
    WEATHER_COLUMNS,
)

_ON_TIME_FLAGS = ("on_time_dep", "on_time_arr")

TIMING_MEANS = tuple(f"avg_{name}" for name in TIMING_COLUMNS)
ON_TIME_PERCENTS = tuple(f"{flag}_pct" for flag in _ON_TIME_FLAGS)
WEATHER_MEANS = tuple(f"avg_{name}" for name in WEATHER_COLUMNS)
METRIC_COLUMNS = ("total_flights", *TIMING_MEANS, *ON_TIME_PERCENTS, *WEATHER_MEANS)

_TOTAL_EXPRESSIONS = {
    "total_flights": "count(*)",
    **{f"sum_{name}": f"sum({name})" for name in (*MEASURE_COLUMNS, *_ON_TIME_FLAGS)},
    **{f"count_{name}": f"count({name})" for name in MEASURE_COLUMNS},
}
_METRICS_FROM_FLIGHTS = {
    "total_flights": "count(*)",
    **{f"avg_{name}": f"avg({name})" for name in MEASURE_COLUMNS},
    **{f"{flag}_pct": f"avg({flag}) * 100" for flag in _ON_TIME_FLAGS},
}
_METRICS_FROM_TOTALS = {
    "total_flights": "total_flights",
    **{
        f"avg_{name}": f"try_divide(sum_{name}, count_{name})"
        for name in MEASURE_COLUMNS
    },
    **{f"{flag}_pct": f"sum_{flag} / total_flights * 100" for flag in _ON_TIME_FLAGS},
}


def summarize(flights: DataFrame, keys: Sequence[str] = ROUTE_MONTH_KEYS) -> DataFrame:
    """Aggregate typed flights into one row of ``METRIC_COLUMNS`` per group, including groups with null keys.

    Means ignore null measures, while on-time percentages use all flights as the denominator.
    """
    return flights.groupBy(*keys).agg(
        *(expr(f"{_METRICS_FROM_FLIGHTS[name]} AS {name}") for name in METRIC_COLUMNS)
    )


def totals(flights: DataFrame, keys: Sequence[str] = ROUTE_MONTH_KEYS) -> DataFrame:
    """Compute the sums and counts for a summary. Unlike means, these can be updated incrementally."""
    return flights.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in _TOTAL_EXPRESSIONS.items())
    )


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    sums = (
        expr(f"sum(`{name}`) AS `{name}`") for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*sums)


def summarize_totals(
    group_totals: DataFrame, keys: Sequence[str] = ROUTE_MONTH_KEYS
) -> DataFrame:
    """Compute the same metrics as ``summarize`` from pre-aggregated ``group_totals``."""
    return group_totals.selectExpr(
        *keys, *(f"{_METRICS_FROM_TOTALS[name]} AS {name}" for name in METRIC_COLUMNS)
    )
