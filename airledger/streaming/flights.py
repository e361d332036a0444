"""Streaming jobs over raw flights. Each ``start_`` function has a matching ``read_`` function for its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, window
from pyspark.sql.streaming import StreamingQuery

from airledger.columns import FLIGHT_KEYS, RECORD_COLUMNS, ROUTE_MONTH_KEYS
from airledger.functions.dates import day_period, month_period
from airledger.functions.parsing import empty_as_null, iso_date
from airledger.functions.punctuality import percent, row_count
from airledger.operators import sizing
from airledger.operators.cleaning import drop_nulls, cast_and_flag_flights
from airledger.operators.naming import Lookups, attach_names
from airledger.operators.periods import (
    count_buckets,
    collect_period_sizes,
    reduce_by_period,
    add_stored_counts,
)
from airledger.operators.summary import summarize
from airledger.plans.backfill import get_summary_table
from airledger.sources.parquet import (
    PERIOD_COLUMN,
    count_rows_by_period,
    list_period_folders,
    write_prepartitioned,
)
from airledger.sources.period_table import PeriodTable
from airledger.sources.scratch import Scratch
from airledger.sources.storage import read_parquet
from airledger.streaming.jobs import StreamJob

_WINDOW_KEYS = ("origin", "window_start")
# Number of hash partitions for records without a date.
_UNDATED_BUCKETS = 16
# Number of rows a task can buffer for a shuffle in the memory needed to group and sort one row.
_BUFFERED_PER_GROUPED = 3


def start_route_summary(raw: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a query that maintains the monthly route summary by upserting the groups each batch changes."""
    table = get_summary_table(raw.sparkSession, job.table)
    summary = summarize(cast_and_flag_flights(raw))
    return job.for_each_batch(
        summary,
        lambda updates, change_id: table.upsert(updates, ROUTE_MONTH_KEYS, change_id),
    )


def read_route_summary(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the route summary for all flights processed so far."""
    return get_summary_table(spark, job.table).read()


def start_named_flights(
    raw: DataFrame, lookups: Lookups, job: StreamJob
) -> StreamingQuery:
    """Start a query that appends typed flights, with on-time flags and lookup names, to a drill-down table."""
    flights = cast_and_flag_flights(raw).select(
        "file_id", *FLIGHT_KEYS, "dep_delay", "arr_delay", "on_time_dep", "on_time_arr"
    )
    writer = (
        attach_names(flights, lookups)
        .writeStream.format("parquet")
        .option("path", job.table)
    )
    return job.start(raw.sparkSession, writer)


def read_named_flights(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the enriched flights from all committed batches."""
    return spark.read.parquet(job.table)


def start_first_sightings(raw: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a query that appends only the first occurrence of each record, however late its duplicates arrive.

    The stream is stateless: each batch is deduplicated against the stored records for the same days, in tasks of
    bounded size. A replayed batch therefore appends only the missing records, even after a partial write.

    Each batch is read twice, to count rows per day and to deduplicate, and the stored records once. The batch is
    materialized only if its source cannot be split into tasks small enough to shuffle.
    """
    undated_bucket = -1 - pmod(F.hash(*RECORD_COLUMNS), lit(_UNDATED_BUCKETS))
    day_partition = coalesce(day_period(iso_date("fl_date")), undated_bucket)
    record_stream = raw.select(
        *(empty_as_null(name).alias(name) for name in RECORD_COLUMNS)
    )

    def count_rows_by_day(batch_df: DataFrame) -> DataFrame:
        return count_buckets(
            batch_df.withColumn(PERIOD_COLUMN, day_partition), RECORD_COLUMNS
        )

    def append_new_records(
        bucket_counts: DataFrame, change_id: str, batch_df: DataFrame
    ) -> None:
        spark = batch_df.sparkSession
        # There are few enough counts to sum in a single task, which avoids a shuffle.
        period_sizes, folders = collect_period_sizes(
            bucket_counts.coalesce(1)
        ), list_period_folders(spark, job.table)
        stored_paths = [
            f"{job.table}/{folders[period]}"
            for period in sorted(period_sizes.keys() & folders.keys())
        ]
        stored_df = read_parquet(
            spark, *stored_paths, schema=batch_df.schema
        ).withColumn("stored", lit(True))
        max_shuffle_rows = (
            batch_df.rdd.getNumPartitions() * sizing.TASK_ROWS * _BUFFERED_PER_GROUPED
        )
        with Scratch(spark) as scratch:
            if sum(size.rows for size in period_sizes.values()) > max_shuffle_rows:
                batch_df = scratch.snapshot(
                    batch_df, maxRecordsPerFile=sizing.TASK_ROWS
                )
            combined_df = (
                batch_df.withColumn("stored", lit(False))
                .unionByName(stored_df)
                .withColumn(PERIOD_COLUMN, day_partition)
            )
            period_sizes = add_stored_counts(
                period_sizes, count_rows_by_period(spark, job.table, stored_paths)
            )
            deduplicated_df = reduce_by_period(
                combined_df,
                RECORD_COLUMNS,
                F.max("stored").alias("stored"),
                sizes=period_sizes,
            )
            write_prepartitioned(
                deduplicated_df.filter("NOT stored").drop("stored"), job.table, "append"
            )

    return job.for_each_batch(
        record_stream, append_new_records, reduce=count_rows_by_day, with_batch=True
    )


def read_first_sightings(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the deduplicated records processed so far."""
    return read_parquet(
        spark, job.table, schema=", ".join(f"{name} STRING" for name in RECORD_COLUMNS)
    ).select(*RECORD_COLUMNS)


def start_airport_alerts(
    raw: DataFrame,
    job: StreamJob,
    window_days: int = 7,
    min_flights: int = 5,
    min_on_time_pct: float = 70,
) -> StreamingQuery:
    """Start a query that maintains alerts for airports with a low on-time departure rate over a sliding window.

    The window slides by one day. Late-arriving rows can raise, update or clear an alert.
    """
    sliding_window = window(
        col("flight_date").cast("timestamp_ntz"), f"{window_days} days", "1 day"
    )
    window_counts = (
        drop_nulls(cast_and_flag_flights(raw), "flight_date", "origin")
        .groupBy("origin", sliding_window)
        .agg(row_count().alias("flights"), F.sum("on_time_dep").alias("on_time"))
        .selectExpr(
            "origin", "CAST(window.start AS DATE) AS window_start", "flights", "on_time"
        )
    )
    should_alert = (col("flights") >= min_flights) & (
        col("on_time") * 100 < col("flights") * min_on_time_pct
    )
    table = _get_alert_table(raw.sparkSession, job)
    return job.for_each_batch(
        window_counts,
        lambda updates, change_id: table.upsert(
            updates, _WINDOW_KEYS, change_id, keep=should_alert
        ),
    )


def read_airport_alerts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the active alerts."""
    return (
        _get_alert_table(spark, job)
        .read()
        .withColumn("on_time_dep_pct", percent("on_time", "flights"))
        .drop("on_time")
    )


def _get_alert_table(spark: SparkSession, job: StreamJob) -> PeriodTable:
    return PeriodTable(spark, job.table, month_period("window_start"))
