"""Refresh the published tables whenever raw files land.

A stream of file paths triggers the refresh. Spark's file source ignores names that start with ``_`` or ``.``, so
these hidden files do not trigger a refresh themselves; they are ingested with the next arrival.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.plans.incremental import RouteTotals
from airledger.plans.intake import new_files
from airledger.plans.publishing import Destination
from airledger.plans.refresh import refresh
from airledger.rules import STANDARD_RULES, Rules
from airledger.sources.csv_files import (
    RawFeed,
    list_delivered_files,
    scan_mixed_flights,
)
from airledger.sources.listing import list_files
from airledger.sources.period_table import generate_change_id
from airledger.sources.scratch import Scratch
from airledger.streaming.jobs import StreamJob, create_file_stream_reader

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def refresh_on_arrival(
    spark: SparkSession,
    feed: RawFeed,
    destination: Destination,
    job: StreamJob,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Start a query that incrementally refreshes both published tables whenever new files land.

    Only files missing from the ledger are read, each using its own header, and added to the stored totals. Only
    the affected months are republished, so a late row corrects its month regardless of age. Batches run
    sequentially and only when there is a new file, and replays are idempotent. Hidden files are also ingested
    on every startup. Files must be immutable once landed; otherwise, use ``rebuild_on_arrival``.
    """
    feed.require_apart(spark, destination.folder, job.folder)
    route_totals = RouteTotals(spark, job.table, rules)

    def ingest_and_publish() -> None:
        change_id = generate_change_id()
        if pending_files := new_files(
            list_delivered_files(spark, feed.folder), route_totals.table, change_id
        ):
            with Scratch(spark) as scratch:
                route_totals.add_batch(
                    scan_mixed_flights(spark, pending_files, scratch.snapshot),
                    change_id,
                )
        route_totals.publish(feed.lookups(spark), destination)

    if len(list_delivered_files(spark, feed.folder)) > len(
        list_files(spark, feed.folder)
    ):
        ingest_and_publish()
    return job.start(
        spark,
        _stream_new_file_paths(spark, feed).writeStream.foreachBatch(
            lambda batch_df, batch_id: ingest_and_publish()
        ),
    )


def rebuild_on_arrival(
    spark: SparkSession,
    feed: RawFeed,
    destination: Destination,
    job: StreamJob,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Start a query that runs a full refresh whenever new files land, also picking up rewrites and deletions."""
    feed.require_apart(spark, destination.folder, job.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh(spark, feed, destination, rules)

    return job.start(
        spark,
        _stream_new_file_paths(spark, feed).writeStream.foreachBatch(process_batch),
    )


def _stream_new_file_paths(spark: SparkSession, feed: RawFeed) -> DataFrame:
    """Return a stream of new file paths. The content column is pruned, so file contents are not read."""
    return (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .load(feed.folder)
        .select("path")
    )
