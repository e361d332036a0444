"""Write the customers and airline tables and register them in the catalog.

Two folders cannot be replaced atomically, so both tables are first written to a standby location, and the
catalog points there while the main folders are updated. If a publish fails at any step, catalog readers still
see a complete pair of tables, and the next publish finishes the work.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.functions.dates import period
from airledger.operators.scoring import add_scores
from airledger.plans.gold import AIRLINE_TABLE, CUSTOMERS_TABLE
from airledger.rules import STANDARD_WEIGHTS, Weights
from airledger.sources.catalog import DATABASE, create_database, register_table
from airledger.sources.journal import Journal
from airledger.sources.parquet import PERIOD_COLUMN, replace_table
from airledger.sources.scratch import Scratch
from airledger.sources.storage import Folder

_logger = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]
# Returns the customers rows for the given ``yyyymm`` months, or for all months if passed None.
MonthlyRowsLoader = Callable[[list[int] | None], DataFrame]

_MAIN, _STANDBY = "main", "standby"


@dataclass(frozen=True)
class Destination:
    """Where and how the tables are published.

    Attributes:
        folder: Parent of the ``customers`` and ``airline`` table folders.
        database: The catalog database in which the tables are registered.
        standby: Keep a second copy of both tables to serve catalog readers while the main copy is rewritten.
            Disabling it halves the writes, but a failed publish leaves the tables inconsistent until it is rerun.
        partition_by: Columns to partition both tables by, for readers that filter on them.
    """

    folder: str
    database: str = DATABASE
    standby: bool = True
    partition_by: tuple[str, ...] = ()


def log_written(table: str) -> None:
    """Log that a table was written. This is the default ``ProgressCallback``."""
    _logger.info("wrote %s", table)


def publish(
    customers: DataFrame,
    destination: Destination,
    weights: Weights = STANDARD_WEIGHTS,
    on_written: ProgressCallback = log_written,
) -> None:
    """Write customers, then airline, then register both. Any failure raises and aborts the publish.

    The rows are computed once, before any active folder is modified. ``on_written`` is called
    with the table name after each completed write, and may raise to abort the publish.
    """
    _Publication(customers.sparkSession, destination, weights, on_written).run(
        lambda _: customers, {}
    )


def publish_months(
    spark: SparkSession,
    customers: MonthlyRowsLoader,
    stamps: Mapping[int, str],
    destination: Destination,
    weights: Weights = STANDARD_WEIGHTS,
    on_written: ProgressCallback = log_written,
) -> bool:
    """Like ``publish``, but partition by month and overwrite only the partitions that have changed.

    ``stamps`` maps each month to a version stamp that changes whenever its rows or scores do. A destination
    with its own ``partition_by`` is fully overwritten. Returns whether anything was written.
    """
    target_stamps = (
        {}
        if destination.partition_by
        else {str(month): stamp for month, stamp in stamps.items()}
    )
    return _Publication(spark, destination, weights, on_written).run(
        customers, target_stamps
    )


def publish_folder(df: DataFrame, location: str) -> DataFrame:
    """Overwrite one table's folder and read it back, materializing the input before replacing existing data."""
    if not Folder(df.sparkSession, location).names():
        return replace_table(df, location)
    with Scratch(df.sparkSession) as scratch:
        return replace_table(scratch.snapshot(df), location)


def register_pair(spark: SparkSession, folder: str, database: str = DATABASE) -> None:
    """Create or update the catalog tables backed by ``folder``: airline first, then customers."""
    create_database(spark, database, f"{folder}/_database")
    for table in (AIRLINE_TABLE, CUSTOMERS_TABLE):
        register_table(spark, database, table, f"{folder}/{table}")


def get_active_folder(spark: SparkSession, destination: Destination) -> str | None:
    """Return the folder that readers should use, or None if nothing has been published yet."""
    if side := _journal(spark, destination).latest.get("served"):
        return _get_side_folder(destination, side)
    return (
        destination.folder
        if Folder(spark, destination.folder).holds(f"{AIRLINE_TABLE}/_SUCCESS")
        else None
    )


def register_active_pair(spark: SparkSession, destination: Destination) -> None:
    """Register the most recently published tables in a catalog that may not contain them yet."""
    folder = get_active_folder(spark, destination)
    if folder is None:
        raise FileNotFoundError(f"nothing is published at {destination.folder}")
    register_pair(spark, folder, destination.database)


class _Publication:
    """One publish run. The journal tracks the active side (main or standby) and each side's monthly version stamps."""

    def __init__(
        self,
        spark: SparkSession,
        destination: Destination,
        weights: Weights,
        on_written: ProgressCallback,
    ):
        self._spark = spark
        self._destination = destination
        self._weights = weights
        self._on_written = on_written
        self._journal = _journal(spark, destination)

    def run(self, customers: MonthlyRowsLoader, stamps: dict[str, str]) -> bool:
        active_folder = get_active_folder(self._spark, self._destination)
        serving_main = active_folder == self._destination.folder
        up_to_date = (
            serving_main and stamps and self._journal.latest.get(_MAIN) == stamps
        )
        # A crash between the two registrations leaves one catalog table pointing at the inactive side.
        if active_folder and (up_to_date or self._journal.latest.get("unfinished")):
            register_pair(self._spark, active_folder, self._destination.database)
        if up_to_date:
            return False
        with Scratch(self._spark) as scratch:
            if serving_main and self._destination.standby:
                self._renew(_MAIN, self._renew(_STANDBY, customers, stamps), stamps)
            elif serving_main:
                self._renew(
                    _MAIN, lambda months: scratch.snapshot(customers(months)), stamps
                )
            else:
                self._renew(_MAIN, customers, stamps)
        return True

    def _renew(
        self, side: str, customers: MonthlyRowsLoader, stamps: dict[str, str]
    ) -> MonthlyRowsLoader:
        """Refresh one side, make it active, and return a loader for its customers table."""
        folder = _get_side_folder(self._destination, side)
        stored_stamps = self._journal.latest.get(side, {})
        unchanged = (
            dict(stored_stamps.items() & stamps.items())
            if stored_stamps.keys() <= stamps.keys()
            else {}
        )
        stale_months = (
            sorted(map(int, stamps.keys() - unchanged.keys())) if unchanged else None
        )
        customers_df = customers(stale_months)
        self._journal.append(
            self._journal.latest | {side: unchanged, "unfinished": True}
        )
        load_customers = self._write(
            customers_df, folder, CUSTOMERS_TABLE, bool(stamps), stale_months
        )
        self._write(
            add_scores(load_customers(stale_months), self._weights),
            folder,
            AIRLINE_TABLE,
            bool(stamps),
            stale_months,
        )
        try:
            register_pair(self._spark, folder, self._destination.database)
            self._journal.append(
                self._journal.latest
                | {side: stamps, "served": side, "unfinished": False}
            )
        except Exception:
            if (
                previous_folder := get_active_folder(self._spark, self._destination)
            ) not in (None, folder):
                register_pair(self._spark, previous_folder, self._destination.database)
            raise
        return load_customers

    def _write(
        self,
        df: DataFrame,
        folder: str,
        table: str,
        by_month: bool,
        stale_months: list[int] | None,
    ) -> MonthlyRowsLoader:
        partition_cols = (
            (PERIOD_COLUMN,) if by_month else self._destination.partition_by
        )
        df = df.withColumn(PERIOD_COLUMN, period("year", "month")) if by_month else df
        written = replace_table(
            df,
            f"{folder}/{table}",
            partition_cols,
            keep_other_partitions=stale_months is not None,
        )
        self._on_written(table)
        return lambda months: (
            written
            if months is None
            else written.filter(col(PERIOD_COLUMN).isin(months))
        ).drop(PERIOD_COLUMN)


def _get_side_folder(destination: Destination, side: str) -> str:
    return destination.folder if side == _MAIN else f"{destination.folder}/_standby"


def _journal(spark: SparkSession, destination: Destination) -> Journal:
    return Journal(spark, f"{destination.folder}/_journal")
