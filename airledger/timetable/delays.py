"""Delay attribution: propagation from an aircraft's previous leg, and chronically late flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from airledger.functions.dates import MICROS_PER_MINUTE, month_index
from airledger.operators.runs import group_by_run

_AIRCRAFT_DAY_KEYS = ["aircraft_id", "flight_date"]
_FLIGHT_KEYS = ["op_carrier", "fl_num", "origin", "dest"]


def compute_delay_propagation(
    legs: DataFrame, turnaround_minutes: float = 30
) -> DataFrame:
    """Split each departure delay into inherited delay and new delay.

    A leg inherits the arrival delay of the aircraft's previous leg that day, if it arrived at this leg's origin,
    minus any scheduled ground time beyond the turnaround. Inherited minutes are attributed, as ``knock_on_minutes``,
    to the root leg of the chain. Legs with a null aircraft, date, scheduled departure or departure delay are dropped.
    All three window steps reuse a single shuffle by aircraft and date.
    """
    aircraft_day_window = Window.partitionBy(_AIRCRAFT_DAY_KEYS).orderBy(
        "sched_dep", "leg_id"
    )
    prev_leg = col("feeder")
    ground_minutes = (
        unix_micros("sched_dep") - unix_micros(prev_leg.sched_arr)
    ) / MICROS_PER_MINUTE
    residual_delay = prev_leg.arr_delay - greatest(
        ground_minutes - turnaround_minutes, lit(0)
    )
    has_inbound_leg = (
        (prev_leg.dest == col("origin"))
        & prev_leg.sched_arr.isNotNull()
        & prev_leg.arr_delay.isNotNull()
    )
    inherited_delay = when(
        has_inbound_leg, greatest(least("dep_delay", residual_delay), lit(0))
    ).otherwise(0.0)
    chain_start_id = when(col("inherited_delay") == 0, col("leg_id"))
    knock_on_minutes = F.sum("inherited_delay").over(
        Window.partitionBy(*_AIRCRAFT_DAY_KEYS, "root_leg_id")
    )
    return (
        legs.dropna(subset=[*_AIRCRAFT_DAY_KEYS, "sched_dep", "dep_delay"])
        .withColumn(
            "feeder",
            lag(struct("dest", "sched_arr", "arr_delay")).over(aircraft_day_window),
        )
        .withColumn("inherited_delay", inherited_delay)
        .select(
            "leg_id",
            *_AIRCRAFT_DAY_KEYS,
            row_number().over(aircraft_day_window).alias("leg_no"),
            "dep_delay",
            "inherited_delay",
            expr("greatest(dep_delay, 0) - inherited_delay AS new_delay"),
            last(chain_start_id, ignorenulls=True)
            .over(aircraft_day_window)
            .alias("root_leg_id"),
        )
        .withColumn(
            "knock_on_minutes",
            when(expr("leg_id = root_leg_id"), knock_on_minutes).otherwise(0.0),
        )
    )


def find_chronically_late_flights(
    legs: DataFrame, late_minutes: int = 30, min_days: int = 10, min_months: int = 3
) -> DataFrame:
    """Return each span of at least ``min_months`` consecutive months in which a flight was late on most operating days.

    A month qualifies if the flight operated on at least ``min_days`` days. A day without a recorded arrival
    counts as late, consistent with the published figures.
    """
    is_late = coalesce(col("arr_delay") > late_minutes, lit(True))
    daily_stats = (
        legs.dropna(subset=[*_FLIGHT_KEYS, "flight_date"])
        .groupBy(*_FLIGHT_KEYS, "flight_date")
        .agg(
            F.max(is_late).alias("late"),
            F.sum("arr_delay").alias("minutes"),
            count("arr_delay").alias("arrivals"),
        )
    )
    sum_cols = [F.sum(name).alias(name) for name in ("minutes", "arrivals")]
    late_months = (
        daily_stats.groupBy(*_FLIGHT_KEYS, trunc("flight_date", "month").alias("month"))
        .agg(count("*").alias("days"), count_if("late").alias("late_days"), *sum_cols)
        .filter((col("days") >= min_days) & (2 * col("late_days") > col("days")))
    )
    spans = group_by_run(late_months, _FLIGHT_KEYS, month_index("month")).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").cast("int").alias("span_months"),
        F.sum("days").alias("flight_days"),
        F.sum("late_days").alias("late_days"),
        try_divide(F.sum("minutes"), F.sum("arrivals")).alias("avg_arr_delay"),
    )
    return spans.filter(col("span_months") >= min_months).drop("run")
