"""Earliest-arrival journey search over the timetable."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from airledger.functions.dates import MICROS_PER_MINUTE
from airledger.network.frontier import search
from airledger.network.legs import MAX_LEGS_PER_TASK, filter_valid_legs
from airledger.operators.sizing import dispatch_by_group_size, get_partition_count
from airledger.timetable.sweep import MAX_LEGS, find_best_journeys

_ROUTE_DAY_KEYS = ["flight_date", "origin", "dest"]
_TIME_COLUMNS = ["depart_at", "arrive_at"]


def find_earliest_arrivals(
    legs: DataFrame, connection_minutes: int = 45, task_legs: int = MAX_LEGS_PER_TASK
) -> DataFrame:
    """Return the best journey per day and airport pair: earliest arrival, then latest departure, then fewest legs.

    A journey's legs share one flight date, so days are solved in parallel, each in a single task if it has at most
    ``task_legs`` legs. This shuffles only the legs, not the far more numerous candidate journeys. Larger days
    fall back to a join-based search.
    """
    valid_legs = filter_valid_legs(legs).filter(
        "flight_date IS NOT NULL AND sched_arr > sched_dep"
    )
    nonstop_journeys = valid_legs.selectExpr(
        *_ROUTE_DAY_KEYS,
        "sched_dep AS depart_at",
        "sched_arr AS arrive_at",
        "string(leg_id) AS itinerary"
    )
    # A chronological scan cannot connect to a leg that has already departed, so negative connection times use joins.
    max_group_size = min(task_legs, MAX_LEGS) if connection_minutes >= 0 else 0
    solvers = (
        partial(solver, connection=connection_minutes * MICROS_PER_MINUTE)
        for solver in (_search_in_tasks, _search_with_joins)
    )
    return dispatch_by_group_size(
        nonstop_journeys, ["flight_date"], max_group_size, *solvers
    )


def _search_in_tasks(single: DataFrame, connection: int) -> DataFrame:
    def solve_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_best_journeys(pa.Table.from_batches(batches), connection)

    legs = single.withColumns({name: unix_micros(name) for name in _TIME_COLUMNS})
    legs_by_day = legs.repartition(
        get_partition_count(legs.sparkSession, legs.count()), "flight_date"
    ).groupBy("flight_date")
    journeys = legs_by_day.applyInArrow(
        solve_day,
        legs.selectExpr(
            *_ROUTE_DAY_KEYS, *_TIME_COLUMNS, "int(NULL) AS legs", "itinerary"
        ).schema,
    )
    return journeys.withColumns(
        {name: timestamp_micros(name) for name in _TIME_COLUMNS}
    )


def _search_with_joins(single: DataFrame, connection: int) -> DataFrame:
    """Find the best journeys with iterative joins, extending all journeys one leg at a time.

    A journey is pruned if another with no more legs departs no earlier and arrives no later, since any extension
    would work equally well from that one. For each onward route, only the earliest-arriving feasible leg is used.
    """

    def get_nonstop_journeys(routes: DataFrame) -> DataFrame:
        return routes.select(*_ROUTE_DAY_KEYS, "slices", inline("route.services"))

    def extend_journeys(candidates: DataFrame) -> DataFrame:
        def can_connect(leg: Column) -> Column:
            return unix_micros(leg.depart_at) >= unix_micros("arrive_at") + connection

        with_next_leg = candidates.withColumn(
            "leg", explode(F.slice(F.filter("route.services", can_connect), 1, 1))
        )
        itinerary = concat_ws(">", "itinerary", "leg.itinerary")
        return _prune_dominated_journeys(
            with_next_leg.withColumns(
                {"arrive_at": col("leg.arrive_at"), "itinerary": itinerary}
            ),
            "slices",
        )

    services = sort_array(
        collect_list(struct("arrive_at", "depart_at", "itinerary"))
    ).alias("services")
    routes = (
        _prune_dominated_journeys(single)
        .groupBy(_ROUTE_DAY_KEYS)
        .agg(struct(services).alias("route"))
    )
    is_dominated = "old.depart_at >= new.depart_at AND old.arrive_at <= new.arrive_at"
    journeys = search(
        routes, ["flight_date"], get_nonstop_journeys, extend_journeys, is_dominated
    )

    best_journey_col = F.min(
        struct("arrive_at", -unix_micros("depart_at"), "legs", "depart_at", "itinerary")
    ).alias("best")
    best_journeys = journeys.groupBy(_ROUTE_DAY_KEYS).agg(best_journey_col)
    return best_journeys.select(
        *_ROUTE_DAY_KEYS,
        "best.depart_at",
        "best.arrive_at",
        "best.legs",
        "best.itinerary"
    )


def _prune_dominated_journeys(journeys: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest departure per day, airport pair and arrival time, if it departs after all earlier-arriving journeys."""
    latest_departures = journeys.groupBy(
        *_ROUTE_DAY_KEYS, *extra_keys, "arrive_at"
    ).agg(F.max(struct("depart_at", "itinerary")).alias("last"))
    earlier_arrivals_window = (
        Window.partitionBy(_ROUTE_DAY_KEYS)
        .orderBy("arrive_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = latest_departures.withColumn(
        "to_beat", F.max("last.depart_at").over(earlier_arrivals_window)
    )
    return candidates.filter("to_beat IS NULL OR last.depart_at > to_beat").select(
        *_ROUTE_DAY_KEYS, *extra_keys, "arrive_at", "last.*"
    )
