"""Sessionize each folder's uploads into bursts that could share a single refresh.

Spark's session windows need a watermark to update a table, and would drop late notifications.
Instead, notifications are stored and each batch recomputes only the bursts it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    left,
    length,
    posexplode,
    sequence,
    substring_index,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.dates import to_micros, slot_to_period, time_slot
from airledger.functions.punctuality import row_count
from airledger.operators.joins import join_groups
from airledger.sources.period_table import PeriodTable
from airledger.sources.scratch import Scratch
from airledger.streaming.jobs import StreamJob

BURST_GAP = timedelta(minutes=15)

_SLOT_KEYS = ["folder", "slot"]


def flight_file_notices(events: DataFrame) -> DataFrame:
    """Return deduplicated notifications for raw CSV files, with each file's ``folder``."""
    object_key = col("object_key")
    return (
        events.filter(object_key.startswith("raw/") & object_key.endswith(".csv"))
        .select("event_id", "event_time", "object_key", "object_size")
        .distinct()
        .withColumn(
            "folder",
            left(
                object_key,
                length(object_key) - length(substring_index(object_key, "/", -1)),
            ),
        )
    )


def find_bursts(notices: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Group each folder's notifications into bursts separated by more than ``gap`` of inactivity.

    Notifications in the same ``gap``-length slot always share a burst, so only the slots are sorted.
    The time range bounds the slot count, even when uploads are heavily skewed towards one folder.
    """
    slotted_notices = notices.withColumn("slot", time_slot("event_time", gap))
    slots = slotted_notices.groupBy("folder", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    folder_window = Window.partitionBy("folder").orderBy("slot")
    exceeds_gap = unix_micros("first") - unix_micros(
        lag("last").over(folder_window)
    ) > to_micros(gap)
    slot_bursts = slots.withColumn("opens", exceeds_gap).withColumn(
        "burst", count_if("opens").over(folder_window)
    )
    return (
        join_groups(slotted_notices, slot_bursts, ["folder", "slot"])
        .groupBy("folder", "burst")
        .agg(
            F.min("event_time").alias("burst_start"),
            F.max("event_time").alias("burst_end"),
            row_count().alias("notices"),
            count_distinct("object_key").alias("objects"),
            F.sum("object_size").alias("total_bytes"),
        )
        .drop("burst")
    )


def start_bursts(
    events: DataFrame, job: StreamJob, gap: timedelta = BURST_GAP
) -> StreamingQuery:
    """Start a query that maintains the burst table, including bursts that are still open."""
    spark = events.sparkSession
    notice_table = PeriodTable(
        spark,
        f"{job.folder}/notices",
        slot_to_period(time_slot("event_time", gap), gap),
    )
    burst_table = _get_burst_table(spark, job)

    def process_batch(new_notices: DataFrame, change_id: str) -> None:
        notice_table.merge(
            new_notices,
            lambda stored, incoming: stored.unionByName(incoming).distinct(),
            change_id,
        )
        if burst_table.last_change is None:
            burst_table.replace(
                _explode_by_month(find_bursts(new_notices, gap), gap), [], change_id
            )
        elif not burst_table.has_applied(change_id):
            _recompute_affected_bursts(
                burst_table, notice_table, new_notices, gap, change_id
            )

    return job.for_each_batch(events, process_batch, reduce=flight_file_notices)


def read_bursts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the bursts for all notifications processed so far."""
    return (
        _get_burst_table(spark, job)
        .read()
        .filter("month_no = 0")
        .drop("month_no", "month")
    )


def _covered_slots(gap: timedelta, margin: int = 0) -> Column:
    """Return the slots a burst spans, plus ``margin`` slots on either side."""
    return sequence(
        time_slot("burst_start", gap) - margin, time_slot("burst_end", gap) + margin
    )


def _explode_by_month(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Emit one row per month a burst spans, so matching a notification needs no scan of earlier partitions."""
    months = array_distinct(
        transform(_covered_slots(gap), lambda slot: slot_to_period(slot, gap))
    )
    return bursts.select("*", posexplode(months).alias("month_no", "month"))


def _recompute_affected_bursts(
    burst_table: PeriodTable,
    notice_table: PeriodTable,
    new_notices: DataFrame,
    gap: timedelta,
    change_id: str,
) -> None:
    """Recompute the bursts in or adjacent to a slot with a new notification, reading only their month partitions."""

    def collect_months(slots: DataFrame) -> list[int]:
        return [
            row[0]
            for row in slots.select(slot_to_period(col("slot"), gap))
            .distinct()
            .collect()
        ]

    new_slots = new_notices.select(
        "folder", time_slot("event_time", gap).alias("slot")
    ).distinct()
    candidate_bursts = burst_table.read(
        collect_months(
            new_slots.selectExpr("explode(sequence(slot - 1, slot + 1)) AS slot")
        )
    )
    matched_bursts = join_groups(
        candidate_bursts.withColumn("slot", explode(_covered_slots(gap, margin=1))),
        new_slots,
        _SLOT_KEYS,
        "semi",
    )
    burst_slots = (
        matched_bursts.select("folder", "burst_start", "burst_end")
        .distinct()
        .select("folder", explode(_covered_slots(gap)))
    )
    with Scratch(burst_table.spark) as scratch:
        affected_slots = scratch.snapshot(new_slots.union(burst_slots).distinct())
        months = collect_months(affected_slots)
        affected_notices = join_groups(
            notice_table.read(months).withColumn("slot", time_slot("event_time", gap)),
            affected_slots,
            _SLOT_KEYS,
            "semi",
        )
        unaffected_bursts = join_groups(
            burst_table.read(months).withColumn("slot", time_slot("burst_start", gap)),
            affected_slots,
            _SLOT_KEYS,
            "anti",
        )
        burst_table.replace(
            _explode_by_month(find_bursts(affected_notices, gap), gap).unionByName(
                unaffected_bursts.drop("slot")
            ),
            months,
            change_id,
        )


def _get_burst_table(spark: SparkSession, job: StreamJob) -> PeriodTable:
    return PeriodTable(spark, job.table, col("month"))
