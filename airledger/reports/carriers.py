"""Carrier comparison reports."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from airledger.columns import (
    CARRIER_MONTH_KEYS,
    CODE_COLUMNS,
    ROUTE_COLUMNS,
    ROUTE_MONTH_KEYS,
)
from airledger.functions import scores
from airledger.functions.punctuality import on_time, percent, row_count
from airledger.operators.cleaning import drop_nulls
from airledger.operators.ranking import rank_with_tolerance
from airledger.operators.scoring import add_scores
from airledger.operators.summary import summarize

ON_TIME_THRESHOLDS = (0, 5, 15, 30, 60, 180)
# Minimum air time for medium-haul and long-haul flights.
MEDIUM_HAUL_MINUTES = 90
LONG_HAUL_MINUTES = 180

_EFFECT_COLUMNS = {
    scores.FRICTION: "friction_effect",
    scores.BOTTLENECK: "bottleneck_effect",
    scores.DISRUPTION: "weather_effect",
    scores.RELIABILITY: "reliability_effect",
}


def build_monthly_scorecard(flights: DataFrame) -> DataFrame:
    """Compute the five scores over each carrier's pooled monthly flights and rank carriers by health."""
    scored = add_scores(summarize(flights, CARRIER_MONTH_KEYS)).select(
        *CARRIER_MONTH_KEYS, "total_flights", *scores.SCORES
    )
    return scored.withColumn(
        "health_rank", rank_with_tolerance(scores.HEALTH, ("year", "month"))
    )


def decompose_health_changes(flights: DataFrame) -> DataFrame:
    """Attribute each carrier's month-over-month health change to the four component scores."""
    scored = add_scores(
        summarize(drop_nulls(flights, "flight_date", "op_carrier"), CARRIER_MONTH_KEYS)
    )
    month_index = col("year") * 12 + col("month")
    carrier_window = Window.partitionBy("op_carrier").orderBy("year", "month")
    effects = {
        _EFFECT_COLUMNS[score]: coefficient
        * (col(score) - lag(score).over(carrier_window))
        for score, coefficient in scores.health_coefficients().items()
    }
    return (
        scored.withColumns(
            {
                **effects,
                "months_apart": month_index - lag(month_index).over(carrier_window),
            }
        )
        .filter("months_apart = 1")
        .select(
            *CARRIER_MONTH_KEYS,
            *effects,
            reduce(operator.add, map(col, effects)).alias("health_change"),
        )
    )


def compare_with_route_peers(flights: DataFrame) -> DataFrame:
    """Compare each carrier's on-time arrival rate with its peers on the same routes in the same months.

    Peer totals are the route totals minus the carrier's own, which avoids a self-join.
    """
    monthly_totals = (
        drop_nulls(flights, "flight_date", *CODE_COLUMNS)
        .groupBy(*ROUTE_MONTH_KEYS)
        .agg(row_count().alias("flights"), F.sum("on_time_arr").alias("on_time"))
    )
    route_month_window = Window.partitionBy(*ROUTE_COLUMNS, "year", "month")
    peer_columns = {
        f"peer_{name}": F.sum(name).over(route_month_window) - col(name)
        for name in ("flights", "on_time")
    }
    contested_flights = expr("sum(if(peer_flights > 0, flights, 0))")
    expected_on_time = expr("sum(flights * try_divide(peer_on_time, peer_flights))")
    return (
        monthly_totals.withColumns(peer_columns)
        .groupBy("year", "op_carrier")
        .agg(
            F.sum("flights").alias("flights"),
            contested_flights.alias("contested_flights"),
            percent(
                expr("sum(if(peer_flights > 0, on_time, 0))"), contested_flights
            ).alias("own_on_time_pct"),
            percent(expected_on_time, contested_flights).alias("peer_on_time_pct"),
        )
    )


def sweep_on_time_thresholds(
    flights: DataFrame, thresholds: Sequence[int] = ON_TIME_THRESHOLDS
) -> DataFrame:
    """Compute each carrier's yearly reliability and rank at each on-time threshold.

    All thresholds are evaluated in a single aggregation, so only aggregated rows are exploded.
    """
    threshold_stats = (
        struct(
            lit(threshold).alias("threshold"),
            row_count().alias("flights"),
            (avg(on_time("dep_delay", threshold)) * 100).alias("on_time_dep_pct"),
            (avg(on_time("arr_delay", threshold)) * 100).alias("on_time_arr_pct"),
        )
        for threshold in thresholds
    )
    return (
        drop_nulls(flights, "flight_date", "op_carrier")
        .groupBy("year", "op_carrier")
        .agg(array(*threshold_stats).alias("verdicts"))
        .select("year", "op_carrier", inline("verdicts"))
        .withColumn("reliability", scores.reliability())
        .withColumn(
            "reliability_rank",
            rank_with_tolerance("reliability", ("year", "threshold")),
        )
    )


def count_flight_outcomes(flights: DataFrame) -> DataFrame:
    """Count each carrier's monthly flights by outcome: on time, late, departed only, or not flown."""
    outcome_counts = flights.groupBy(*CARRIER_MONTH_KEYS).agg(
        row_count().alias("flights"),
        F.sum("on_time_arr").alias("on_time_flights"),
        (count("arr_delay") - F.sum("on_time_arr")).alias("late_flights"),
        expr("count_if(arr_delay IS NULL AND dep_delay IS NOT NULL) AS departed_only"),
        expr("count_if(arr_delay IS NULL AND dep_delay IS NULL) AS not_flown"),
    )
    completed_flights = col("on_time_flights") + col("late_flights")
    return outcome_counts.withColumns(
        {
            "completion_pct": percent(completed_flights, "flights"),
            "on_time_arr_pct": percent("on_time_flights", "flights"),
            "completed_on_time_pct": percent("on_time_flights", completed_flights),
        }
    )


def compute_delay_recovery(flights: DataFrame) -> DataFrame:
    """Count late departures that arrive on time and on-time departures that arrive late, by carrier and haul."""
    haul = (
        when(isnull("air_time"), "unknown")
        .when(col("air_time") < MEDIUM_HAUL_MINUTES, "short")
        .when(col("air_time") < LONG_HAUL_MINUTES, "medium")
        .otherwise("long")
    )
    return (
        drop_nulls(flights, "dep_delay", "arr_delay")
        .groupBy("op_carrier", haul.alias("haul"))
        .agg(
            row_count().alias("flights"),
            expr("count_if(on_time_dep = 0) AS late_departures"),
            expr("count_if(on_time_dep = 0 AND on_time_arr = 1) AS recovered"),
            expr("count_if(on_time_dep = 1 AND on_time_arr = 0) AS lost_en_route"),
            expr(
                "avg(if(on_time_dep = 0, dep_delay - arr_delay, NULL)) AS avg_minutes_gained"
            ),
        )
    )
