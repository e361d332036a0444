"""Connected components of each carrier's network."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, least

from airledger.network.kernels import find_connected_components
from airledger.network.legs import MAX_LEGS_PER_TASK, extract_airports, count_legs
from airledger.operators.joins import join_groups
from airledger.operators.sizing import dispatch_by_group_size, repartition_across_cores
from airledger.sources.scratch import iterate

_NETWORK_KEYS = ["op_carrier", "year", "month"]
_SCHEMA = (
    "op_carrier STRING, year INT, month INT, airport STRING, "
    "component STRING, component_airports BIGINT, component_flights BIGINT"
)


def find_carrier_components(
    flights: DataFrame, max_legs_per_task: int = MAX_LEGS_PER_TASK
) -> DataFrame:
    """Return the connected component and its size for each carrier, month and airport.

    Flights are treated as undirected edges. Each component is labelled with its smallest airport code.
    """
    return dispatch_by_group_size(
        count_legs(flights, _NETWORK_KEYS),
        _NETWORK_KEYS,
        max_legs_per_task,
        _find_components_in_pandas,
        _find_components_with_joins,
    )


def _find_components_in_pandas(legs: DataFrame) -> DataFrame:
    def label_components(key: tuple, network_legs: pd.DataFrame) -> pd.DataFrame:
        return find_connected_components(network_legs).assign(
            op_carrier=key[0], year=key[1], month=key[2]
        )

    return (
        repartition_across_cores(legs, *_NETWORK_KEYS)
        .groupBy(*_NETWORK_KEYS)
        .applyInPandas(label_components, _SCHEMA)
    )


def _find_components_with_joins(legs: DataFrame) -> DataFrame:
    """Run the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce".

    Edges are rewired until every airport points directly to the smallest code in its component.
    The number of iterations grows only logarithmically with the length of the longest path.
    """
    links = legs.selectExpr(
        *_NETWORK_KEYS,
        "greatest(origin, dest) AS airport",
        "least(origin, dest) AS other"
    ).distinct()
    star_edges = iterate(
        links, lambda edges: _small_star(_large_star(edges)), until=_edges_equal
    )
    airport_roots = extract_airports(legs, _NETWORK_KEYS).join(
        star_edges, [*_NETWORK_KEYS, "airport"], "left"
    )
    airports = airport_roots.withColumn("component", coalesce("other", "airport"))
    component_sizes = airports.groupBy(*_NETWORK_KEYS, "component").agg(
        count("*").alias("component_airports"),
        F.sum("departures").alias("component_flights"),
    )
    return join_groups(
        airports.drop("other", "departures"),
        component_sizes,
        [*_NETWORK_KEYS, "component"],
    )


def _large_star(links: DataFrame) -> DataFrame:
    symmetric_edges = links.union(links.select(*_NETWORK_KEYS, "other", "airport"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).where("other > airport")
    return (
        larger_neighbours.select(*_NETWORK_KEYS, "other", "smallest")
        .toDF(*links.columns)
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    rewired = _with_min_neighbour(links).select(
        *_NETWORK_KEYS, explode(array("airport", "other")), "smallest"
    )
    return rewired.toDF(*links.columns).where("airport != other").distinct()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    """Add a ``smallest`` column with the minimum code among each airport and its neighbours."""
    min_codes = links.groupBy(*_NETWORK_KEYS, "airport").agg(
        F.min(least("airport", "other")).alias("smallest")
    )
    return join_groups(links, min_codes, [*_NETWORK_KEYS, "airport"])


def _edges_equal(links: DataFrame, before: DataFrame) -> bool:
    return (
        links.union(before).groupBy(*links.columns).count().where("count = 1").isEmpty()
    )
