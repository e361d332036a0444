"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least, posexplode

from airledger.llm.frames import stored
from airledger.operators.joins import join_groups
from airledger.sources.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` in the edges (``a``, ``b``) to its ``root``, the smallest node in its component.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce".
    No step builds an adjacency list, and long chains shrink geometrically.
    """
    directed = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = stored(directed.filter("node != root").distinct(), scratch)
    while not _is_star_forest(edges):
        bidirectional = edges.union(edges.select("root", "node"))
        large_star = (
            _with_min_neighbour(bidirectional)
            .filter("root > node")
            .select("root", "smallest")
            .toDF("node", "root")
        )
        small_star = (
            _with_min_neighbour(large_star)
            .select(explode(array("node", "root")), "smallest")
            .toDF("node", "root")
        )
        edges = stored(small_star.filter("node != root").distinct(), scratch)
    return edges


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_groups(
        edges,
        edges.groupBy("node").agg(F.min(least("node", "root")).alias("smallest")),
        ["node"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.max("points") == 1) & (count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )
