"""Airport reports on taxi times, disruptions and punctuality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    weekday,
    when,
)

from airledger.functions.punctuality import (
    on_time_pct,
    percent,
    reliability_points,
    row_count,
)
from airledger.functions.scores import bottleneck
from airledger.operators.cleaning import drop_nulls, keep
from airledger.operators.quantiles import value_counts, with_percentiles
from airledger.operators.ranking import rank_with_tolerance
from airledger.operators.runs import group_by_run
from airledger.operators.sides import explode_airport_sides
from airledger.operators.summary import totals

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Floating-point tolerance so that a day equal to a constant baseline is not flagged as an anomaly.
_ANOMALY_MARGIN = 1e-6


def rank_bottlenecks(flights: DataFrame) -> DataFrame:
    """Rank airports within each year by the ratio of taxi time to air time.

    Unlike the published route score, this counts only taxi time at the airport itself.
    """
    return (
        explode_airport_sides(
            drop_nulls(flights, "flight_date"), "year", "taxi", "air_time"
        )
        .groupBy("year", "airport")
        .agg(
            expr("count_if(side = 'departure') AS departures"),
            expr("count_if(side = 'arrival') AS arrivals"),
            expr("avg(if(side = 'departure', taxi, NULL)) AS avg_taxi_out"),
            expr("avg(if(side = 'arrival', taxi, NULL)) AS avg_taxi_in"),
            avg("air_time").alias("avg_air_time"),
        )
        .withColumn("bottleneck_score", bottleneck())
        .withColumn(
            "bottleneck_rank", rank_with_tolerance("bottleneck_score", ("year",))
        )
    )


def compute_excess_taxi_time(
    flights: DataFrame, unimpeded_percentile: int = 10, long_wait_minutes: float = 15
) -> DataFrame:
    """Compute excess taxi-out minutes (time queueing for take-off) per airport and month.

    The baseline is the unimpeded taxi time: a low percentile of taxi-out times for the same
    carrier, airport and year.
    """
    valid_departures = keep(
        drop_nulls(flights, "flight_date", "origin"), "taxi_out > 0"
    )
    taxi_counts = value_counts(
        valid_departures, "origin", "op_carrier", "year", "month", "taxi_out"
    )
    excess = greatest(col("taxi_out") - col("unimpeded"), lit(0.0))
    return (
        with_percentiles(
            taxi_counts,
            ("origin", "op_carrier", "year"),
            "taxi_out",
            {"unimpeded": unimpeded_percentile},
        )
        .groupBy("origin", "year", "month")
        .agg(
            F.sum("flights").alias("flights"),
            expr("sum(taxi_out * flights) AS taxi_minutes"),
            F.sum(excess * col("flights")).alias("excess_minutes"),
            F.sum(when(excess > long_wait_minutes, col("flights")).otherwise(0)).alias(
                "long_waits"
            ),
        )
    )


def find_disruption_streaks(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive days on which fewer than half of an airport's departures were on time."""
    daily_totals = totals(
        drop_nulls(flights, "flight_date", "origin"), ("origin", "flight_date")
    )
    disrupted_days = daily_totals.filter("sum_on_time_dep * 2 < total_flights")
    return (
        group_by_run(disrupted_days, ("origin",), unix_date("flight_date"))
        .agg(
            F.min("flight_date").alias("first_day"),
            F.max("flight_date").alias("last_day"),
            row_count().cast("int").alias("spell_days"),
            F.sum("total_flights").alias("flights"),
            percent(F.sum("sum_on_time_dep"), F.sum("total_flights")).alias(
                "on_time_dep_pct"
            ),
            try_divide(F.sum("sum_o_prcp"), F.sum("count_o_prcp")).alias("avg_o_prcp"),
            try_divide(F.sum("sum_o_wspd"), F.sum("count_o_wspd")).alias("avg_o_wspd"),
        )
        .filter(col("spell_days") >= min_days)
        .drop("run")
    )


def find_delay_anomalies(
    flights: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    num_stddevs: float = 3,
) -> DataFrame:
    """Find days when an airport's mean departure delay is a high outlier against its trailing baseline."""
    daily_delays = (
        drop_nulls(flights, "flight_date", "origin", "dep_delay")
        .groupBy("origin", "flight_date")
        .agg(row_count().alias("flights"), avg("dep_delay").alias("avg_dep_delay"))
    )
    lookback_window = (
        Window.partitionBy("origin").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    baseline_columns = {
        "baseline_days": count("avg_dep_delay").over(lookback_window).cast("int"),
        "baseline_mean": avg("avg_dep_delay").over(lookback_window),
        "baseline_sd": stddev_samp("avg_dep_delay").over(lookback_window),
    }
    threshold = col("baseline_mean") + num_stddevs * col("baseline_sd")
    return (
        daily_delays.withColumn("day", unix_date("flight_date"))
        .withColumns(baseline_columns)
        .filter(
            (col("baseline_days") >= min_baseline_days)
            & (col("avg_dep_delay") - threshold > _ANOMALY_MARGIN)
        )
        .drop("day")
    )


def compute_rolling_reliability(flights: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute trailing-window reliability per carrier and origin for each day with flights."""
    keys = ("op_carrier", "origin", "flight_date")
    daily_totals = (
        drop_nulls(flights, *keys)
        .groupBy(*keys)
        .agg(
            row_count().alias("day_flights"),
            F.sum(reliability_points()).alias("points"),
        )
        .withColumn("day", unix_date("flight_date"))
    )
    trailing_window = (
        Window.partitionBy("op_carrier", "origin")
        .orderBy("day")
        .rangeBetween(1 - window_days, 0)
    )
    window_flights = F.sum("day_flights").over(trailing_window)
    return daily_totals.select(
        *keys,
        "day_flights",
        window_flights.alias("window_flights"),
        (F.sum("points").over(trailing_window) / window_flights).alias("reliability"),
    )


def compute_weekday_punctuality(flights: DataFrame) -> DataFrame:
    """Pivot on-time departure rates by weekday and pick the best weekday per airport and calendar month."""
    weekday_stats = (
        drop_nulls(flights, "flight_date", "origin")
        .groupBy("origin", "month", (weekday("flight_date") + 1).alias("weekday"))
        .agg(row_count().alias("flights"), on_time_pct("on_time_dep").alias("pct"))
    )
    return weekday_stats.groupBy("origin", "month").agg(
        F.sum("flights").alias("flights"),
        *(
            expr(f"max(if(weekday = {number}, pct, NULL)) AS {day}_pct")
            for number, day in enumerate(WEEKDAYS, 1)
        ),
        expr("max_by(weekday, struct(pct, -weekday)) AS best_weekday"),
    )
