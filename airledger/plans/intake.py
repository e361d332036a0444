"""Exactly-once ingestion of files and deliveries into a stored table.

Each table tracks what it has ingested in ledgers. New entries take effect if and only if the table commits the
change that created them, so batches may be replayed or overlap, and an interrupted job can safely be rerun.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    expr,
    lit,
    shiftright,
    struct,
    unix_micros,
    xxhash64,
)

from airledger.columns import DELIVERY_COLUMNS, RECORD_COLUMNS
from airledger.operators.joins import join_groups
from airledger.sources.listing import (
    InputError,
    ListedFile,
    files_to_dataframe,
    list_files,
)
from airledger.sources.period_table import PeriodTable
from airledger.sources.scratch import Scratch
from airledger.sources.storage import read_parquet
from airledger.sources.tables import SCHEMAS, get_table_path

FILE_LEDGER = "files"
_DELIVERY_LEDGER = "deliveries"


def new_files(
    files: Sequence[ListedFile], table: PeriodTable, change_id: str
) -> list[ListedFile]:
    """Return the files that ``table`` has not ingested and stage them in its ledger, without opening them."""
    unprocessed_files = find_new_files(
        files, table.attached(FILE_LEDGER, like=files_to_dataframe(table.spark, []))
    )
    if unprocessed_files:
        table.attach(
            FILE_LEDGER, files_to_dataframe(table.spark, unprocessed_files), change_id
        )
    return unprocessed_files


def find_new_files(files: Sequence[ListedFile], ledger: DataFrame) -> list[ListedFile]:
    """Return the files missing from ``ledger``. Raise ``InputError`` if a known file's size has changed."""
    known_files = ledger.selectExpr("source_file", "size AS known_size")
    new_or_changed = (
        files_to_dataframe(ledger.sparkSession, files)
        .join(known_files, "source_file", "left")
        .filter("NOT size <=> known_size")
    )
    previous_sizes = dict(new_or_changed.select("source_file", "known_size").collect())
    if changed_file := next(
        (name for name, size in previous_sizes.items() if size is not None), None
    ):
        raise InputError(
            f"{changed_file} has changed since it was taken in; deliver corrections as new files"
        )
    return [file for file in files if file.source_file in previous_sizes]


def read_unprocessed_flights(
    data_dir: str, table: PeriodTable, change_id: str
) -> DataFrame | None:
    """Read new deliveries from unprocessed landed flight files, or return None if ``table`` is already up to date."""
    unprocessed_files = new_files(
        list_files(table.spark, get_table_path(data_dir, "flights")), table, change_id
    )
    if not unprocessed_files and table.last_change:
        return None
    raw = read_parquet(
        table.spark,
        *(file.location for file in unprocessed_files),
        schema=SCHEMAS["flights"],
    )
    new_records = filter_new_deliveries(raw, table, change_id)
    return raw.limit(0) if new_records is None else new_records


def record_hash() -> Column:
    """Return a hash of all ``RECORD_COLUMNS`` of a raw record."""
    # xxhash64 skips nulls, so replace them with empty strings to preserve each value's position.
    return xxhash64(*(coalesce(name, lit("")) for name in RECORD_COLUMNS))


def delivery_fingerprint(row_hash: Column) -> Column:
    """Build the ledger's ``content`` column: a delivery's row count and a digest of its ``record_hash`` values."""
    return struct(count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 40))).alias(
        "content"
    )


def filter_new_deliveries(
    raw: DataFrame,
    table: PeriodTable,
    change_id: str,
    fingerprints: DataFrame | None = None,
) -> DataFrame | None:
    """Return the rows of deliveries that ``table`` has not ingested, or None if all are replays.

    A delivery is all rows sharing a ``file_id`` and ``landed_at``, and must be passed in full. The ledger stores
    its row count and digest; a known delivery that reappears with different rows raises ``InputError``.
    To compute other aggregates in the same pass, supply each ``delivery_fingerprint`` in ``fingerprints``,
    which is evaluated once.
    """
    if fingerprints is None:
        fingerprints = raw.groupBy(*DELIVERY_COLUMNS).agg(
            delivery_fingerprint(record_hash())
        )
    if table.last_change is None:
        table.attach(_DELIVERY_LEDGER, fingerprints, change_id)
        return raw
    ledger = table.attached(_DELIVERY_LEDGER, like=fingerprints).withColumnRenamed(
        "content", "known"
    )
    with Scratch(table.spark) as scratch:
        fingerprints = scratch.snapshot(fingerprints)
        landed_micros = unix_micros("landed_at")
        ledger = ledger.filter(
            landed_micros.between(
                *fingerprints.agg(F.min(landed_micros), F.max(landed_micros)).first()
            )
        )
        # Deliveries with a changed fingerprint sort before exact replays.
        first_match = (
            fingerprints.join(ledger, list(DELIVERY_COLUMNS))
            .drop("landed_at")
            .orderBy(expr("content = known"))
            .first()
        )
        if not first_match:
            table.attach(_DELIVERY_LEDGER, fingerprints, change_id)
            return raw
        if first_match.content != first_match.known:
            raise InputError(
                f"file {first_match.file_id} was taken in with other rows; pass each delivery whole"
            )
        new_deliveries = table.attach(
            _DELIVERY_LEDGER,
            fingerprints.join(ledger, list(DELIVERY_COLUMNS), "anti"),
            change_id,
        )
    return (
        None
        if new_deliveries.isEmpty()
        else join_groups(raw, new_deliveries, DELIVERY_COLUMNS, "semi")
    )
