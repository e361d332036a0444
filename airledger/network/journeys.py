"""Shortest paths between airports, by leg count or travel time, with no limit on path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from airledger.columns import CODE_COLUMNS, ROUTE_COLUMNS
from airledger.network.frontier import search
from airledger.network.legs import filter_valid_legs, count_legs
from airledger.operators.cleaning import keep


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum number of legs for every reachable airport pair in each carrier's network."""

    def select_pairs(journeys: DataFrame) -> DataFrame:
        return journeys.select(*CODE_COLUMNS, "slices")

    routes = count_legs(flights, ["op_carrier"]).select(
        *CODE_COLUMNS, struct("flights").alias("route")
    )
    reachable = search(
        routes,
        ["op_carrier"],
        select_pairs,
        lambda df: select_pairs(df).distinct(),
        beaten="true",
    )
    return reachable.select(*CODE_COLUMNS, "legs")


def find_fastest_journeys(
    flights: DataFrame, connection_minutes: float = 45
) -> DataFrame:
    """Return the fastest journey for each airport pair, using each route's mean gate-to-gate time.

    Ties are broken by fewest legs, then by itinerary in lexicographic order.
    """

    def build_nonstop_journeys(routes: DataFrame) -> DataFrame:
        return routes.selectExpr(
            *ROUTE_COLUMNS,
            "slices",
            "route.minutes AS total_minutes",
            "origin || '>' || dest AS itinerary"
        )

    def select_fastest(journeys: DataFrame) -> DataFrame:
        best = F.min(struct("total_minutes", "itinerary")).alias("best")
        return (
            journeys.groupBy(*ROUTE_COLUMNS, "slices")
            .agg(best)
            .select(*ROUTE_COLUMNS, "slices", "best.*")
        )

    def extend_journeys(candidates: DataFrame) -> DataFrame:
        minutes = col("total_minutes") + connection_minutes + col("route.minutes")
        return select_fastest(
            candidates.withColumns(
                {
                    "total_minutes": minutes,
                    "itinerary": expr("itinerary || '>' || dest"),
                }
            )
        )

    valid_flights = keep(
        filter_valid_legs(flights), "taxi_out > 0 AND air_time > 0 AND taxi_in > 0"
    )
    routes = valid_flights.groupBy(*ROUTE_COLUMNS).agg(
        expr("struct(avg(taxi_out + air_time + taxi_in) AS minutes) AS route")
    )
    return select_fastest(
        search(
            routes,
            [],
            build_nonstop_journeys,
            extend_journeys,
            beaten="old.total_minutes <= new.total_minutes",
        )
    ).drop("slices")
