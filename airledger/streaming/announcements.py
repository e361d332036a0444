"""Detect deliveries that had no timely upload notification and therefore triggered no refresh.

A stream-stream outer join requires watermarks, which would flag a delivery whose notification is merely
processed late. Here a delivery stays flagged only until its notification is read, however long that takes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, unix_micros
from pyspark.sql.streaming import StreamingQuery

from airledger.columns import DELIVERY_COLUMNS
from airledger.functions.dates import to_micros, slot_to_period, time_slot
from airledger.operators.summary import sum_by_keys
from airledger.sources.period_table import PeriodTable
from airledger.streaming.jobs import StreamJob

# Maximum time between a landing and its notification, in either direction.
TOLERANCE = timedelta(minutes=15)

_SLOT_KEYS = ["file_id", "slot"]


def start_unannounced(
    raw: DataFrame, events: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Start a query that maintains the unannounced deliveries table from the flight and notification streams."""
    spark = raw.sparkSession
    notice_table = PeriodTable(
        spark, f"{job.folder}/notices", slot_to_period(col("slot"), TOLERANCE)
    )
    flagged_table = _get_flagged_table(spark, job)

    def process_batch(event_counts: DataFrame, change_id: str) -> None:
        landings = event_counts.filter("NOT is_notice").selectExpr(
            *_SLOT_KEYS, "moment AS landed_at", "count AS flight_rows"
        )
        notices = _explode_to_adjacent_slots(event_counts.filter("is_notice"))
        notice_table.merge(
            notices,
            lambda stored, incoming: _get_nearest_notice_times(
                stored.unionByName(incoming)
            ),
            change_id,
        )
        if not flagged_table.has_applied(change_id):
            months = flagged_table.periods_of(
                landings.select("slot").union(notices.select("slot"))
            )
            pending = sum_by_keys(
                flagged_table.read(months, like=landings).unionByName(landings),
                (*_SLOT_KEYS, "landed_at"),
            )
            flagged_table.replace(
                _find_unannounced_landings(pending, notice_table.read(months)),
                months,
                change_id,
            )

    def count_events(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .withColumn("slot", time_slot("moment", TOLERANCE))
        )

    landing_stream = raw.selectExpr(
        "file_id", "landed_at AS moment", "false AS is_notice"
    )
    notice_stream = events.filter("file_id IS NOT NULL").selectExpr(
        "file_id", "event_time AS moment", "true AS is_notice"
    )
    return job.for_each_batch(
        landing_stream.unionByName(notice_stream), process_batch, reduce=count_events
    )


def read_unannounced(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the deliveries processed so far that lack a timely notification, with their ``flight_rows``."""
    return (
        _get_flagged_table(spark, job).read().select(*DELIVERY_COLUMNS, "flight_rows")
    )


def _explode_to_adjacent_slots(notices: DataFrame) -> DataFrame:
    """Replicate each notification to its own time slot and both adjacent slots, as an earlier or later candidate.

    The slot length equals the tolerance, so the maximum ``earlier`` and minimum ``later`` timestamps are enough
    to check every landing in a slot. This avoids join fan-out, however many events a file has.
    """
    stack_args = "slot - 1, NULL, moment, slot, moment, NULL, slot + 1, moment, NULL"
    return notices.selectExpr(
        "file_id", f"stack(3, {stack_args}) AS (slot, earlier, later)"
    )


def _get_nearest_notice_times(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_SLOT_KEYS).agg(
        F.max("earlier").alias("earlier"), F.min("later").alias("later")
    )


def _find_unannounced_landings(
    landings: DataFrame, nearest_notices: DataFrame
) -> DataFrame:
    landed_micros = unix_micros("landed_at")
    gap_micros = least(
        landed_micros - unix_micros("earlier"), unix_micros("later") - landed_micros
    )
    is_unannounced = gap_micros.isNull() | (gap_micros > to_micros(TOLERANCE))
    return (
        landings.join(nearest_notices, _SLOT_KEYS, "left")
        .filter(is_unannounced)
        .select(*landings.columns)
    )


def _get_flagged_table(spark: SparkSession, job: StreamJob) -> PeriodTable:
    return PeriodTable(spark, job.table, slot_to_period(col("slot"), TOLERANCE))
