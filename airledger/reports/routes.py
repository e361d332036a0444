"""Reports on directed routes and the carriers that operate them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, first, lag, min_by, trunc, when

from airledger.columns import CODE_COLUMNS, ROUTE_COLUMNS
from airledger.functions.dates import month_index
from airledger.functions.punctuality import percent, reliability_points, row_count
from airledger.functions.scores import HEALTH
from airledger.operators.cleaning import drop_nulls
from airledger.operators.quantiles import value_counts, with_percentiles
from airledger.operators.ranking import top_n_per_group
from airledger.operators.runs import group_by_run
from airledger.operators.scoring import add_scores
from airledger.operators.summary import summarize


def find_best_carriers(flights: DataFrame, min_flights: int = 5) -> DataFrame:
    """Find the most reliable carrier and the runner-up per route and year."""
    eligible_carriers = (
        _drop_null_keys(flights)
        .groupBy("year", *CODE_COLUMNS)
        .agg(
            row_count().alias("flights"), avg(reliability_points()).alias("reliability")
        )
        .filter(col("flights") >= min_flights)
    )
    order_by = (desc("reliability"), desc("flights"), "op_carrier")
    return (
        top_n_per_group(eligible_carriers, ("year", *ROUTE_COLUMNS), order_by, 2)
        .groupBy("year", *ROUTE_COLUMNS)
        .agg(
            min_by("op_carrier", "place").alias("best_carrier"),
            min_by("flights", "place").alias("best_flights"),
            F.max("reliability").alias("best_reliability"),
            expr("max(if(place = 2, op_carrier, NULL)) AS runner_up"),
            expr("max(if(place = 2, reliability, NULL)) AS runner_up_reliability"),
        )
    )


def find_worst_by_health(flights: DataFrame, n: int = 10) -> DataFrame:
    """Find the ``n`` route-carrier combinations with the lowest health scores in each month.

    Combinations without a positive mean air time are excluded, since their score reflects missing data.
    """
    scored = (
        add_scores(summarize(_drop_null_keys(flights)))
        .filter("avg_air_time > 0")
        .withColumnRenamed(HEALTH, "health")
    )
    order_by = (F.round("health", 9), *ROUTE_COLUMNS, "op_carrier")
    return top_n_per_group(scored, ("year", "month"), order_by, n).select(
        "year",
        "month",
        "place",
        *ROUTE_COLUMNS,
        "op_carrier",
        "total_flights",
        "health",
    )


def compute_trends(flights: DataFrame) -> DataFrame:
    """Compute monthly route metrics with prior-month, prior-year and year-to-date comparisons."""
    monthly_stats = (
        drop_nulls(flights, "flight_date", *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS, "year", "month")
        .agg(row_count().alias("flights"), F.sum("on_time_arr").alias("on_time"))
        .withColumns(
            {
                "on_time_pct": percent("on_time", "flights"),
                "position": col("year") * 12 + col("month"),
            }
        )
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("position")
    lag_columns = {
        f"{prefix}_{metric}": first(metric).over(
            route_window.rangeBetween(-lag_months, -lag_months)
        )
        for prefix, lag_months in (("prev_month", 1), ("prev_year", 12))
        for metric in ("flights", "on_time_pct")
    }
    ytd_window = Window.partitionBy(*ROUTE_COLUMNS, "year").orderBy("month")
    return (
        monthly_stats.withColumns(lag_columns)
        .withColumn(
            "ytd_on_time_pct",
            percent(
                F.sum("on_time").over(ytd_window), F.sum("flights").over(ytd_window)
            ),
        )
        .drop("on_time", "position")
    )


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles and the mean delay at or above p90, per route and carrier."""
    keys = (*ROUTE_COLUMNS, "op_carrier")
    percentiles = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}
    delay_counts = value_counts(drop_nulls(flights, "arr_delay"), *keys, "arr_delay")
    tail_weight = when(col("arr_delay") >= col("p90_delay"), col("flights"))
    return (
        with_percentiles(delay_counts, keys, "arr_delay", percentiles)
        .groupBy(*keys)
        .agg(
            F.sum("flights").alias("measured_flights"),
            *(F.min(name).alias(name) for name in percentiles),
            (F.sum(tail_weight * col("arr_delay")) / F.sum(tail_weight)).alias(
                "tail_avg_delay"
            ),
        )
    )


def compute_market_concentration(flights: DataFrame) -> DataFrame:
    """Compute each route's yearly leader and Herfindahl-Hirschman index (sum of squared percentage shares)."""
    carrier_totals = (
        _drop_null_keys(flights)
        .groupBy("year", *CODE_COLUMNS)
        .agg(row_count().alias("flown"), F.sum("on_time_arr").alias("on_time"))
    )
    total_flights = F.sum("flown")
    return carrier_totals.groupBy("year", *ROUTE_COLUMNS).agg(
        total_flights.alias("flights"),
        row_count().alias("carrier_count"),
        expr("min_by(op_carrier, struct(-flown, op_carrier)) AS leader"),
        percent(F.max("flown"), total_flights).alias("leader_share_pct"),
        (F.sum(F.pow("flown", 2)) / F.pow(total_flights, 2) * 100**2).alias(
            "concentration"
        ),
        percent(F.sum("on_time"), total_flights).alias("on_time_arr_pct"),
    )


def find_service_spans(flights: DataFrame) -> DataFrame:
    """Find spans of consecutive service months and the gaps between them, per carrier and route."""
    monthly_counts = value_counts(
        _drop_null_keys(flights),
        *CODE_COLUMNS,
        trunc("flight_date", "month").alias("month_start"),
    )
    spans = group_by_run(monthly_counts, CODE_COLUMNS, month_index("month_start")).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        row_count().cast("int").alias("span_months"),
        F.sum("flights").alias("flights"),
    )
    previous_end = lag("last_month").over(
        Window.partitionBy(*CODE_COLUMNS).orderBy("first_month")
    )
    return spans.withColumn(
        "pause_months", month_index("first_month") - month_index(previous_end) - 1
    ).drop("run")


def _drop_null_keys(flights: DataFrame) -> DataFrame:
    return drop_nulls(flights, "flight_date", *CODE_COLUMNS)
