"""Timeliness and completeness checks: missing files, late-arriving rows and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from airledger.columns import CARRIER_MONTH_KEYS
from airledger.functions.dates import month_index, utc_day
from airledger.functions.punctuality import on_time_pct, percent, row_count
from airledger.operators.cleaning import drop_nulls
from airledger.operators.quantiles import value_counts, with_percentiles
from airledger.operators.sides import explode_airport_sides
from airledger.operators.summary import sum_by_keys
from airledger.sources.scratch import snapshot


def reconcile_deliveries(
    raw: DataFrame, files: DataFrame, upload_events: DataFrame
) -> DataFrame:
    """Reconcile delivered data with upload events, returning one status row per file found in either.

    Each input is reduced to one row per file first to avoid skewed joins.
    """
    row_counts = raw.groupBy("file_id").agg(row_count().alias("flight_rows"))
    file_ids = (
        files.select("file_id").distinct().withColumn("in_flight_files", lit(True))
    )
    event_stats = (
        upload_events.filter("file_id IS NOT NULL")
        .groupBy("file_id")
        .agg(
            count_distinct("event_id").alias("notices"),
            F.min("event_time").alias("first_notice_at"),
        )
    )
    joined = row_counts.join(file_ids, "file_id", "full").join(
        event_stats, "file_id", "full"
    )
    status = (
        when(col("notices") == 0, "unannounced")
        .when((col("flight_rows") == 0) & ~col("in_flight_files"), "no_data")
        .when(col("notices") > 1, "rewritten")
        .otherwise("ok")
    )
    return joined.fillna(
        {"flight_rows": 0, "in_flight_files": False, "notices": 0}
    ).withColumn("status", status)


def lag(flights: DataFrame) -> DataFrame:
    """Summarize ingestion lag, in days since the flight date, by carrier and landing month."""
    landing_date = utc_day("landed_at")
    group_keys = ("op_carrier", "landing_month")
    lag_counts = value_counts(
        drop_nulls(flights, "flight_date"),
        "op_carrier",
        trunc(landing_date, "month").alias("landing_month"),
        datediff(landing_date, "flight_date").alias("lag"),
        month_index("flight_date").alias("flight_month"),
    )
    return (
        with_percentiles(lag_counts, group_keys, "lag", {"p50": 50, "p99": 99})
        .groupBy(*group_keys)
        .agg(
            F.sum("flights").alias("flights"),
            F.min("p50").alias("p50_lag_days"),
            F.min("p99").alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
            expr("sum(if(lag > 30, flights, 0)) AS over_30_days"),
            count_distinct("flight_month").alias("months_touched"),
        )
    )


def compute_restatements(flights: DataFrame, report_day: int = 6) -> DataFrame:
    """Compare each carrier's monthly on-time performance before and after late-arriving rows.

    A month's first report includes the rows that landed before ``report_day`` of the following month.
    """
    in_first_report = utc_day("landed_at") < date_add(
        last_day("flight_date"), report_day
    )
    return (
        drop_nulls(flights, "flight_date")
        .withColumn("in_first_report", in_first_report)
        .groupBy(*CARRIER_MONTH_KEYS)
        .agg(
            count_if("in_first_report").alias("first_flights"),
            row_count().alias("final_flights"),
            expr(
                "avg(if(in_first_report, on_time_arr, NULL)) * 100 AS first_on_time_pct"
            ),
            on_time_pct("on_time_arr").alias("final_on_time_pct"),
            expr("count(DISTINCT if(in_first_report, NULL, file_id)) AS late_files"),
        )
    )


def find_reporting_gaps(flights: DataFrame) -> DataFrame:
    """Return date ranges in which a carrier reported no flights, with the other carriers' flight count.

    Gaps are exploded by month and joined to the daily totals on that key, which turns a range join
    into an equi-join with at most 31 matches per month.
    """
    daily_counts = snapshot(
        value_counts(
            drop_nulls(flights, "op_carrier", "flight_date"),
            "op_carrier",
            "flight_date",
        )
    )
    next_flight_date = lead("flight_date").over(
        Window.partitionBy("op_carrier").orderBy("flight_date")
    )
    gaps = daily_counts.select(
        "op_carrier",
        date_add("flight_date", 1).alias("gap_start"),
        date_sub(next_flight_date, 1).alias("gap_end"),
    ).filter("gap_start <= gap_end")
    gap_months = gaps.withColumn(
        "month", explode(sequence(month_index("gap_start"), month_index("gap_end")))
    )
    daily_totals = sum_by_keys(
        daily_counts.drop("op_carrier"), ["flight_date"]
    ).withColumn("month", month_index("flight_date"))
    return (
        gap_months.join(daily_totals, "month", "left")
        .groupBy("op_carrier", "gap_start", "gap_end")
        .agg(
            (datediff("gap_end", "gap_start") + 1).alias("gap_days"),
            expr(
                "sum(if(flight_date BETWEEN gap_start AND gap_end, flights, 0)) AS other_flights"
            ),
        )
    )


def find_flow_imbalances(
    flights: DataFrame, min_flights: int = 5, min_pct: float = 20
) -> DataFrame:
    """Return airports where a carrier's monthly departure and arrival counts differ by at least both thresholds.

    An aircraft that lands must leave again, so a large difference indicates missing records.
    ``imbalance_pct`` is departures minus arrivals, as a percentage of the larger count.
    """
    net_departures = col("departures") - col("arrivals")
    max_count = greatest("departures", "arrivals")
    return (
        explode_airport_sides(
            drop_nulls(flights, "flight_date", "op_carrier"), *CARRIER_MONTH_KEYS
        )
        .groupBy(*CARRIER_MONTH_KEYS, "airport")
        .agg(
            expr("count_if(side = 'departure') AS departures"),
            expr("count_if(side = 'arrival') AS arrivals"),
        )
        .filter(
            (F.abs(net_departures) >= min_flights)
            & (F.abs(net_departures) * 100 >= max_count * min_pct)
        )
        .withColumn("imbalance_pct", percent(net_departures, max_count))
    )
