"""Shared helpers for streaming jobs: sources, storage locations and query startup."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from airledger.operators.sizing import TASK_ROWS
from airledger.session import preferring
from airledger.sources.scratch import Scratch
from airledger.sources.tables import SCHEMAS, get_table_path

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively under a directory.

    By default Spark skips files with a modification time over a week before the newest, which is common for copies.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the landed table ``table_name`` as Parquet files appear in its directory."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(get_table_path(data_dir, table_name))
    )


@dataclass(frozen=True)
class StreamJob:
    """Storage location and trigger settings for a streaming job.

    Attributes:
        folder: Directory for the output table and checkpoint, which are only usable together.
            Restarting a job with the same folder resumes it without data loss or duplicates.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the job
            processes all available files and then stops, which suits scheduled runs.
    """

    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """The path of the job's output table."""
        return f"{self.folder}/table"

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with the RocksDB state store, unless the session is configured otherwise."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with preferring(spark, _ROCKSDB_STATE_CONFIG):
            return writer.start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[..., None],
        reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        *,
        with_batch: bool = False,
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch's new or updated rows and a change ID that is stable across replays.

        The batch is reduced and materialized once, however often ``batch_handler`` reads it. The result is
        bound to the caller's session, because the streaming session disables adaptive query execution.
        ``with_batch`` also passes the original batch, which is re-read from its source on each use.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(stream_df.sparkSession) as scratch:
                reduced_df = scratch.snapshot(
                    reduce(batch_df), maxRecordsPerFile=TASK_ROWS
                )
                batch_handler(
                    reduced_df,
                    get_batch_change_id(batch_id),
                    *([batch_df] if with_batch else []),
                )

        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )


def get_batch_change_id(batch_id: int) -> str:
    """Return the change ID under which a stored table records a micro-batch as applied."""
    return f"batch{batch_id}"
