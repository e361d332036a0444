"""Detect and impute invalid air times, which distort the bottleneck score because it divides by them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, try_divide, when

from airledger.columns import ROUTE_COLUMNS, ROUTE_MONTH_KEYS
from airledger.functions.punctuality import row_count
from airledger.functions.scores import sum_of_means
from airledger.operators.cleaning import drop_nulls
from airledger.operators.joins import join_groups
from airledger.operators.quantiles import value_counts, with_median
from airledger.sources.scratch import snapshot


def find_outliers(
    flights: DataFrame, min_minutes: float = 30, min_deviations: float = 5
) -> DataFrame:
    """Return flights whose air time is over ``min_minutes`` and ``min_deviations`` MADs from the route median.

    The median absolute deviation (MAD) is used because it is robust to outliers. Both medians
    come from one table of value counts, so the flights are scanned twice and never sorted.
    """
    valid_flights = drop_nulls(flights, *ROUTE_COLUMNS, "air_time")
    deviation = F.abs(col("air_time") - col("route_median"))
    counts_with_median = with_median(
        value_counts(valid_flights, *ROUTE_COLUMNS, "air_time"),
        ROUTE_COLUMNS,
        "air_time",
        "route_median",
    )
    counts_with_mad = with_median(
        counts_with_median.withColumn("deviation", deviation),
        ROUTE_COLUMNS,
        "deviation",
        "route_mad",
    )
    route_stats = snapshot(
        counts_with_mad.select(*ROUTE_COLUMNS, "route_median", "route_mad").distinct()
    )
    return (
        join_groups(flights, route_stats, ROUTE_COLUMNS)
        .filter(
            (deviation > min_minutes) & (deviation > col("route_mad") * min_deviations)
        )
        .select(
            "file_id",
            "flight_date",
            "op_carrier",
            "fl_num",
            *ROUTE_COLUMNS,
            "air_time",
            "route_median",
            "route_mad",
        )
    )


def repair_bottlenecks(flights: DataFrame) -> DataFrame:
    """Rescore summary rows whose mean air time is null or non-positive, imputing the route average.

    Routes without an average fall back to the reverse route's; ``basis`` records which was used.
    """
    positive_air_time = when(col("air_time") > 0, col("air_time"))
    monthly_stats = snapshot(
        flights.groupBy(*ROUTE_MONTH_KEYS).agg(
            row_count().alias("total_flights"),
            *(
                avg(name).alias(f"avg_{name}")
                for name in ("taxi_out", "taxi_in", "air_time")
            ),
            F.sum(positive_air_time).alias("air_minutes"),
            count(positive_air_time).alias("timed_flights"),
        )
    )
    route_averages = monthly_stats.groupBy(*ROUTE_COLUMNS).agg(
        try_divide(F.sum("air_minutes"), F.sum("timed_flights"))
    )
    imputed_air_time = coalesce("outbound", "inbound")
    basis = (
        when(isnotnull("outbound"), "route")
        .when(isnotnull("inbound"), "reverse")
        .otherwise("none")
    )
    return (
        monthly_stats.filter("avg_air_time IS NULL OR avg_air_time <= 0")
        .join(
            route_averages.toDF("origin", "dest", "outbound"),
            list(ROUTE_COLUMNS),
            "left",
        )
        .join(
            route_averages.toDF("dest", "origin", "inbound"),
            list(ROUTE_COLUMNS),
            "left",
        )
        .select(
            *ROUTE_MONTH_KEYS,
            "total_flights",
            imputed_air_time.alias("usual_air_time"),
            basis.alias("basis"),
            (sum_of_means("taxi_out", "taxi_in") / imputed_air_time).alias(
                "repaired_bottleneck"
            ),
        )
    )
