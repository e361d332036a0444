"""Scheduled flight connections and those missed because of delays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    explode,
    expr,
    lag,
    month,
    row_number,
    sequence,
    timestamp_micros,
    trunc,
    try_divide,
    unix_micros,
    when,
    year,
)

from airledger.functions.dates import (
    MICROS_PER_MINUTE,
    add_minutes_as_micros,
    time_slot,
    utc_day,
)
from airledger.network.legs import filter_valid_legs
from airledger.operators.joins import join_groups

_STATION_KEYS = ["op_carrier", "airport"]
_ONWARD_ROUTE_KEYS = [*_STATION_KEYS, "onward"]
# Time slot width, as a multiple of the allowed connection time range. Wider slots shuffle fewer departures twice but
# compare each row with more departures. Those comparisons are cheaper in a join than in an array scan.
_JOIN_RANGES_PER_SLOT = 8
_LIST_RANGES_PER_SLOT = 4


def missed_connections(
    legs: DataFrame,
    planned_minutes: tuple[int, int] = (45, 180),
    actual_minutes: tuple[int, int] = (30, 1440),
) -> DataFrame:
    """Aggregate planned connections, missed connections and the resulting wait by airline, airport and month.

    An inbound leg connects to the same airline's first leg to each other destination scheduled to depart within
    ``planned_minutes`` of its arrival. The connection is missed if the layover is below the lower bound of
    ``actual_minutes``. Passengers then take the route's first actual departure in that range, or are ``stranded``.
    """
    valid_legs = filter_valid_legs(legs).dropna(
        subset=["op_carrier", "sched_dep", "sched_arr"]
    )
    outbound = valid_legs.withColumnsRenamed({"origin": "airport", "dest": "onward"})
    scheduled = outbound.withColumn("at", unix_micros("sched_dep"))
    dedup_window = Window.partitionBy(*_ONWARD_ROUTE_KEYS, "at").orderBy(
        asc_nulls_last("leg_id")
    )
    planned = scheduled.withColumn("place", row_number().over(dedup_window)).filter(
        "place = 1"
    )
    # Ties cannot be broken without a leg ID, so null out the delay to count the connection as unmeasured.
    planned = planned.selectExpr(
        *_ONWARD_ROUTE_KEYS, "at", "if(leg_id IS NULL, NULL, dep_delay) AS dep_delay"
    )
    actual = outbound.select(
        *_ONWARD_ROUTE_KEYS,
        add_minutes_as_micros("sched_dep", col("dep_delay")).alias("at"),
    )

    inbound = valid_legs.select(
        "op_carrier", col("dest").alias("airport"), "origin", "sched_arr", "arr_delay"
    )
    arrived_at = add_minutes_as_micros("sched_arr", col("arr_delay"))
    departed_at = add_minutes_as_micros(timestamp_micros("at"), col("dep_delay"))
    candidates = _join_first_departure_per_route(
        inbound, planned, unix_micros("sched_arr"), planned_minutes
    )
    connections = candidates.filter("onward != origin").select(
        *_ONWARD_ROUTE_KEYS,
        trunc(utc_day("sched_arr"), "month").alias("month"),
        (
            is_missed := departed_at
            < arrived_at + actual_minutes[0] * MICROS_PER_MINUTE
        ).alias("missed"),
        when(is_missed, arrived_at).alias("waiting_since"),
    )
    # Pre-aggregate so that successful connections collapse into one row per route and month.
    outcomes = connections.groupBy(connections.columns).count()
    waits = _add_next_departure(
        outcomes, actual.dropna(subset=["at"]), col("waiting_since"), actual_minutes
    )

    def count_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, count, 0))")

    total_wait = F.sum(
        col("count") * ((col("next") - col("waiting_since")) / MICROS_PER_MINUTE)
    )
    return waits.groupBy(
        *_STATION_KEYS, year("month").alias("year"), month("month").alias("month")
    ).agg(
        F.sum("count").alias("connections"),
        count_where("missed IS NULL").alias("unmeasured"),
        count_where("missed").alias("missed"),
        count_where("missed AND next IS NULL").alias("stranded"),
        try_divide(total_wait, count_where("next IS NOT NULL")).alias(
            "avg_wait_minutes"
        ),
    )


def _join_first_departure_per_route(
    df: DataFrame, departures: DataFrame, since: Column, minutes: tuple[int, int]
) -> DataFrame:
    """Join each row to the first departure within ``minutes`` of ``since`` on every route from its station.

    A departure is first if the previous one left before the range, so the join condition selects it without
    producing extra pairs.
    """
    earliest, latest = (since + bound * MICROS_PER_MINUTE for bound in minutes)
    df, slotted = _assign_time_slots(
        df, departures, since, minutes, _JOIN_RANGES_PER_SLOT
    )
    dep_time, gap = col("at"), col("gap")
    slot_window = Window.partitionBy(*_ONWARD_ROUTE_KEYS, "slot").orderBy(dep_time)
    joined = join_groups(
        df,
        slotted.withColumn("gap", dep_time - lag(dep_time).over(slot_window)),
        [*_STATION_KEYS, "slot"],
    )
    return joined.filter(
        dep_time.between(earliest, latest)
        & (gap.isNull() | (dep_time - gap < earliest))
    ).drop("slot", "gap")


def _add_next_departure(
    df: DataFrame, departures: DataFrame, since: Column, minutes: tuple[int, int]
) -> DataFrame:
    """Add ``next``, the first departure time on each row's route within ``minutes`` of ``since``, or null.

    Each row is joined to one short array of distinct times instead of to every departure.
    """
    earliest, latest = (since + bound * MICROS_PER_MINUTE for bound in minutes)
    df, slotted = _assign_time_slots(
        df, departures, since, minutes, _LIST_RANGES_PER_SLOT
    )
    times_by_slot = slotted.groupBy(*_ONWARD_ROUTE_KEYS, "slot").agg(
        collect_set("at").alias("listed")
    )
    joined = join_groups(df, times_by_slot, [*_ONWARD_ROUTE_KEYS, "slot"], "left")
    in_range = F.filter("listed", lambda dep_time: dep_time.between(earliest, latest))
    return joined.withColumn("next", array_min(in_range)).drop("slot", "listed")


def _assign_time_slots(
    df: DataFrame,
    departures: DataFrame,
    since: Column,
    minutes: tuple[int, int],
    ranges_per_slot: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``slot`` join key to both inputs, shared by a row and all departures within ``minutes`` of ``since``.

    A slot is ``ranges_per_slot`` times as wide as the ``minutes`` range. Departures in a slot's first range are
    replicated to the previous slot.
    """
    range_minutes = max(minutes[1] - minutes[0], 1)

    def to_slot(micros: Column) -> Column:
        return time_slot(
            timestamp_micros(micros), timedelta(minutes=range_minutes * ranges_per_slot)
        )

    departure_slots = sequence(
        to_slot(col("at") - range_minutes * MICROS_PER_MINUTE), to_slot(col("at"))
    )
    return (
        df.withColumn("slot", to_slot(since + minutes[0] * MICROS_PER_MINUTE)),
        departures.withColumn("slot", explode(departure_slots)),
    )
