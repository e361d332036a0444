"""Monthly airport centrality, computed as PageRank weighted by flight count."""

import itertools
import math
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from airledger.network.kernels import compute_pagerank
from airledger.network.legs import MAX_LEGS_PER_TASK, extract_airports, count_legs
from airledger.operators.joins import join_groups
from airledger.operators.sizing import dispatch_by_group_size
from airledger.sources.scratch import iterate

_MONTH_KEYS = ["year", "month"]
_AIRPORT_KEYS = [*_MONTH_KEYS, "airport"]


def compute_airport_centrality(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_legs_per_task: int = MAX_LEGS_PER_TASK,
) -> DataFrame:
    """Compute the PageRank of each airport for each month.

    With probability ``damping`` the random walk follows a departing flight; otherwise, or if there
    is none, it teleports to a random airport. The L1 error per month is at most ``tolerance``.
    """
    steps = math.ceil(math.log(tolerance / 2, damping))
    return dispatch_by_group_size(
        count_legs(flights, _MONTH_KEYS),
        _MONTH_KEYS,
        max_legs_per_task,
        partial(_pagerank_in_pandas, damping=damping, steps=steps),
        partial(
            _pagerank_with_joins, damping=damping, steps=steps, tolerance=tolerance
        ),
    )


def _pagerank_in_pandas(legs: DataFrame, damping: float, steps: int) -> DataFrame:
    def compute_month_ranks(key: tuple, month_legs: pd.DataFrame) -> pd.DataFrame:
        return compute_pagerank(month_legs, damping, steps).assign(
            year=key[0], month=key[1]
        )

    schema = "year INT, month INT, airport STRING, departures BIGINT, centrality DOUBLE"
    return legs.groupBy(*_MONTH_KEYS).applyInPandas(compute_month_ranks, schema)


def _pagerank_with_joins(
    legs: DataFrame, damping: float, steps: int, tolerance: float
) -> DataFrame:
    """Run power iteration with joins. Contributions to a hub are aggregated map-side before the shuffle."""
    step_counter = itertools.count(1)

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = (
            join_groups(
                legs,
                ranks.withColumnRenamed("airport", "origin"),
                [*_MONTH_KEYS, "origin"],
            )
            .groupBy(*_MONTH_KEYS, col("dest").alias("airport"))
            .agg(
                (damping * expr("sum(centrality * flights / departures)")).alias(
                    "arriving"
                )
            )
        )
        teleport_mass = contributions.groupBy(*_MONTH_KEYS).agg(
            (1 - F.sum("arriving")).alias("jumping")
        )
        return join_groups(
            ranks.join(contributions, _AIRPORT_KEYS, "left"), teleport_mass, _MONTH_KEYS
        ).select(
            *_AIRPORT_KEYS,
            "departures",
            "airports",
            col("centrality").alias("previous"),
            expr("nvl(arriving, 0) + jumping / airports AS centrality"),
        )

    def has_converged(ranks: DataFrame, _: DataFrame) -> bool:
        deltas = ranks.groupBy(*_MONTH_KEYS).agg(
            expr("sum(abs(centrality - previous)) AS moved")
        )
        return (
            next(step_counter) >= steps
            or deltas.where(
                col("moved") * damping / (1 - damping) > tolerance
            ).isEmpty()
        )

    airports = extract_airports(legs, _MONTH_KEYS)
    airport_counts = airports.groupBy(*_MONTH_KEYS).agg(count("*").alias("airports"))
    initial_ranks = join_groups(airports, airport_counts, _MONTH_KEYS).withColumn(
        "centrality", 1 / col("airports")
    )
    return iterate(initial_ranks, update_ranks, until=has_converged).select(
        *_AIRPORT_KEYS, "departures", "centrality"
    )
