"""One-stop connections between airports that have no regular nonstop service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from airledger.columns import CODE_COLUMNS, ROUTE_COLUMNS
from airledger.functions.punctuality import row_count
from airledger.network.legs import filter_valid_legs
from airledger.operators.cleaning import drop_nulls
from airledger.operators.sizing import repartition_across_cores
from airledger.sources.scratch import snapshot

# Target number of inbound services per salt bucket (slice). Salting spreads a hub's join across partitions.
_SERVICES_PER_SLICE = 32

_HUB_KEYS = ["op_carrier", "via"]


def find_one_stop_options(flights: DataFrame, min_flights: int = 5) -> DataFrame:
    """Return the connection count and most punctual connection for airport pairs with no regular nonstop.

    A connection is two services on the same carrier, each flown at least ``min_flights`` times. Its
    on-time rate is a single division of integer products, so equal rates tie exactly in floating point.
    """
    services = snapshot(
        drop_nulls(filter_valid_legs(flights), "op_carrier")
        .groupBy(*CODE_COLUMNS)
        .agg(
            row_count().cast("double").alias("flights"),
            F.sum("on_time_arr").cast("double").alias("on_time"),
        )
        .filter(col("flights") >= min_flights)
    )
    inbound = services.toDF("op_carrier", "origin", "via", "in_flights", "in_on_time")
    outbound = services.toDF("op_carrier", "via", "dest", "out_flights", "out_on_time")
    slice_counts = inbound.groupBy(*_HUB_KEYS).agg(
        ceil(row_count() / _SERVICES_PER_SLICE).alias("slices")
    )
    salted = inbound.join(slice_counts, _HUB_KEYS).withColumn(
        "slice", pmod(xxhash64("origin"), "slices")
    )
    replicated = outbound.join(slice_counts, _HUB_KEYS).withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the replicated side.
    options = (
        repartition_across_cores(salted, *_HUB_KEYS, "slice")
        .join(replicated.hint("merge"), [*_HUB_KEYS, "slice"])
        .filter("origin != dest")
    )
    sort_key = expr(
        "struct(-(in_on_time * out_on_time) / (in_flights * out_flights) AS loss, via, op_carrier)"
    )
    return (
        options.groupBy(*ROUTE_COLUMNS)
        .agg(row_count().alias("option_count"), F.min(sort_key).alias("best"))
        .join(services, list(ROUTE_COLUMNS), "anti")
        .selectExpr(
            *ROUTE_COLUMNS,
            "option_count",
            "best.via",
            "best.op_carrier",
            "abs(best.loss) * 100 AS both_on_time_pct"
        )
    )
