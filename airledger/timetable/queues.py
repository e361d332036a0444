"""Departure queue analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, when, year

from airledger.functions.dates import add_minutes_as_micros, utc_day
from airledger.operators.joins import join_groups
from airledger.operators.summary import sum_by_keys


def compute_taxi_time_by_queue(legs: DataFrame) -> DataFrame:
    """Return the departure count and mean taxi-out time per airport, year and queue length.

    Queue length is a running count of other aircraft that have left the gate but not taken off, which avoids a
    self-join. The count is partitioned by day and added to the carryover from earlier days, spreading a hub over
    many tasks to limit skew. ``free_taxi_out`` is the mean taxi-out time when the queue is empty.
    """
    dep_delay = col("dep_delay").cast("long")
    taxi_out = col("taxi_out")
    events = (
        legs.dropna(subset=["origin", "sched_dep", "dep_delay"])
        .filter(taxi_out > 0)
        .withColumns(
            {
                "gate": add_minutes_as_micros("sched_dep", dep_delay),
                "take_off": add_minutes_as_micros("sched_dep", dep_delay + taxi_out),
            }
        )
        .selectExpr(
            "origin",
            "stack(2, gate, 1, 1, taxi_out, take_off, -1, 0, 0) AS (moment, change, departures, minutes)",
        )
        .withColumn("day", utc_day(timestamp_micros("moment")))
    )
    daily_changes = sum_by_keys(
        events.select("origin", "day", "change"), ["origin", "day"]
    )
    carryover = F.sum("change").over(Window.partitionBy("origin").orderBy("day")) - col(
        "change"
    )
    running_count = F.sum("change").over(
        Window.partitionBy("origin", "day").orderBy("moment")
    )
    departures = (
        sum_by_keys(events, ["origin", "day", "moment"])
        .withColumn("taxiing", running_count)
        .filter("departures > 0")
    )
    queue_counts = join_groups(
        departures,
        daily_changes.select("origin", "day", carryover.alias("overnight")),
        ["origin", "day"],
    )

    unimpeded_taxi_out = F.max(
        when(col("queue_length") == 0, col("avg_taxi_out"))
    ).over(Window.partitionBy("origin", "year"))
    return (
        queue_counts.groupBy(
            "origin",
            year("day").alias("year"),
            expr("int(overnight + taxiing - 1) AS queue_length"),
        )
        .agg(
            F.sum("departures").alias("departures"),
            expr("sum(minutes) / sum(departures) AS avg_taxi_out"),
        )
        .withColumn("free_taxi_out", unimpeded_taxi_out)
    )
