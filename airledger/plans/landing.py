"""Loading delivered CSV files into the landing tables that the audits and reports read."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import RECORD_COLUMNS
from airledger.operators.file_lines import parse_flight_records
from airledger.plans.intake import find_new_files
from airledger.sources.csv_files import RawFeed, list_delivered_files, read_file_lines
from airledger.sources.listing import ListedFile, files_to_dataframe
from airledger.sources.parquet import replace_table, write_table
from airledger.sources.scratch import Scratch
from airledger.sources.storage import Folder, read_parquet
from airledger.sources.tables import LOOKUP_TABLES, get_table_path

# Per-batch ledger of source CSV files. The underscore prefix hides it from the table's readers.
_LEDGER_PATH = "_ledger/files"


def land(spark: SparkSession, feed: RawFeed, data_dir: str) -> None:
    """Append unprocessed files from ``feed`` to the flights table in ``data_dir`` and overwrite the lookup tables.

    Each run writes one batch and its file ledger to a hidden staging directory, then commits it with a rename.
    """
    feed.require_apart(spark, data_dir)
    lookups = feed.lookups(spark)
    flights_dir = Folder(spark, get_table_path(data_dir, "flights"))
    ledger_paths = [
        flights_dir.child(f"{batch}/{_LEDGER_PATH}")
        for batch in flights_dir.names("batch-*")
    ]
    ledger = read_parquet(
        spark, *ledger_paths, schema=files_to_dataframe(spark, []).schema
    )
    if unprocessed_files := find_new_files(
        list_delivered_files(spark, feed.folder), ledger
    ):
        staging_name = f"_draft-{uuid.uuid4().hex}"
        with Scratch(spark) as scratch:
            read_landed_records(spark, unprocessed_files, scratch).write.parquet(
                flights_dir.child(staging_name)
            )
        write_table(
            files_to_dataframe(spark, unprocessed_files),
            flights_dir.child(f"{staging_name}/{_LEDGER_PATH}"),
        )
        flights_dir.rename(staging_name, f"batch-{len(ledger_paths):010d}")
    for lookup, (table, name_column) in zip(lookups, LOOKUP_TABLES.items()):
        replace_table(lookup.toDF("code", name_column), get_table_path(data_dir, table))


def read_landed_records(
    spark: SparkSession, files: Sequence[ListedFile], scratch: Scratch
) -> DataFrame:
    """Read CSV records as strings. ``file_id`` is a hash of the file's path and ``landed_at`` its modification time."""
    records = parse_flight_records(
        read_file_lines(spark, files, keep=scratch.snapshot),
        ("source_file", "landed_at"),
        RECORD_COLUMNS,
    )
    return records.selectExpr(
        "xxhash64(source_file) AS file_id", "landed_at", *RECORD_COLUMNS
    )
