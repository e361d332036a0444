"""Breadth-first search for journeys of any length, from all airports in parallel."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from airledger.operators.joins import broadcast_if_small
from airledger.operators.sizing import repartition_across_cores
from airledger.sources.parquet import write_table
from airledger.sources.scratch import Scratch
from airledger.sources.storage import read_parquet

# Journeys ending at a hub are salted to avoid join skew, with one salt bucket (slice) per this many outbound routes.
ROUTES_PER_SLICE = 32


def search(
    routes: DataFrame,
    network_keys: Sequence[str],
    initialize: Callable[[DataFrame], DataFrame],
    extend: Callable[[DataFrame], DataFrame],
    beaten: str,
) -> DataFrame:
    """Extend journeys one leg at a time until the frontier is empty, and return the union of all frontiers.

    ``routes`` has one row per network, ``origin`` and ``dest``, with other attributes in the ``route`` struct.
    ``initialize`` converts routes to nonstop journeys. ``extend`` receives the last frontier joined to each onward
    ``route``, with ``dest`` already set to that route's destination, and returns the best candidates. Both must
    preserve the ``slices`` column, which depends only on ``dest``. A candidate (``new``) is pruned if the SQL
    predicate ``beaten`` holds against a journey from an earlier iteration (``old``) for the same airport pair.

    Each iteration writes only its new journeys, with their ``legs`` count, so losing an executor costs at most
    one iteration.
    """
    spark = routes.sparkSession
    pair_keys = [*network_keys, "origin", "dest"]
    frontier_store = Scratch(spark, "journeys")
    same_pair = " AND ".join(f"new.{name} = old.{name}" for name in pair_keys)
    with Scratch(spark) as scratch:
        routes = _with_slice_counts(scratch.snapshot(routes), network_keys)
        join_keys = [*network_keys, "via", "slice"]
        exploded_salt = expr("explode(sequence(0, origin_slices - 1)) AS slice")
        outbound = scratch.snapshot(
            routes.select(
                *network_keys,
                col("origin").alias("via"),
                exploded_salt,
                "dest",
                "slices",
                "route",
            )
        )
        candidates = initialize(routes.drop("origin_slices"))
        for num_legs in count(1):
            frontier = write_table(candidates, frontier_store.child(f"legs={num_legs}"))
            visited = read_parquet(
                spark, frontier_store.location, schema=frontier.schema
            )
            if frontier.isEmpty():
                return visited
            salted = frontier.withColumn(
                "slice", pmod(xxhash64("origin"), "slices")
            ).drop("slices")
            inbound = repartition_across_cores(
                salted.withColumnRenamed("dest", "via"), *join_keys
            )
            extended = extend(
                inbound.join(broadcast_if_small(outbound), join_keys).filter(
                    "origin != dest"
                )
            )
            candidates = extended.alias("new").join(
                visited.alias("old"), expr(f"{same_pair} AND {beaten}"), "anti"
            )


def _with_slice_counts(routes: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Add the salt bucket counts for each route's origin (``origin_slices``) and destination (``slices``)."""
    origin_slices = routes.groupBy(*network_keys, "origin").agg(
        ceil(F.count("*") / ROUTES_PER_SLICE).alias("origin_slices")
    )
    dest_slices = origin_slices.toDF(*network_keys, "dest", "slices")
    return (
        routes.join(origin_slices, [*network_keys, "origin"])
        .join(dest_slices, [*network_keys, "dest"], "left")
        .fillna(1, ["slices"])
    )
