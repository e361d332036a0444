"""The daily ingestion job: discover new CSV files, land them, publish the affected months, and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit

from airledger.functions.scores import HEALTH
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.operators.joins import join_groups
from airledger.plans.gold import AIRLINE_TABLE
from airledger.plans.incremental import RouteTotals
from airledger.plans.intake import FILE_LEDGER, new_files
from airledger.plans.landing import read_landed_records
from airledger.plans.publishing import Destination, ProgressCallback, log_written
from airledger.rules import STANDARD_RULES, Rules
from airledger.sources.catalog import read_catalog_table
from airledger.sources.csv_files import RawFeed, list_delivered_files
from airledger.sources.listing import files_to_dataframe
from airledger.sources.period_table import generate_change_id
from airledger.sources.scratch import Scratch, snapshot

_LANDED_FOLDER = "flights"
_MONTH_KEYS = ["year", "month"]


class IngestionStore:
    """Storage for a feed's file ledger, its landed records, and the totals used to build the published tables."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = STANDARD_RULES
    ):
        self._spark = spark
        self._location = location
        self._rules = rules
        self._totals = RouteTotals(spark, location, rules)

    def run(
        self,
        feed: RawFeed,
        destination: Destination,
        on_written: ProgressCallback = log_written,
    ) -> DataFrame:
        """Ingest unprocessed files and overwrite the affected months in both published tables.

        The ledger, records and totals are updated in one commit, and the two published tables in another. A rerun
        completes an interrupted run. Repeating a completed run is a no-op and returns an empty report.

        The report has one row per month in the ingested records: its ``new_files`` and ``new_flights``, and the
        ``published_rows``, ``published_flights`` and ``avg_health`` now visible in the airline table.
        """
        feed.require_apart(self._spark, destination.folder, self._location)
        table = self._totals.table
        change_id = generate_change_id()
        lookups = feed.lookups(self._spark)
        unprocessed_files = new_files(
            list_delivered_files(self._spark, feed.folder), table, change_id
        )
        if unprocessed_files or table.last_change is None:
            with Scratch(self._spark) as scratch:
                landed = table.attach(
                    _LANDED_FOLDER,
                    read_landed_records(self._spark, unprocessed_files, scratch),
                    change_id,
                )
            self._totals.add_batch(landed, change_id)
        was_published = self._totals.publish(lookups, destination, on_written)
        return snapshot(
            self._report(
                table.last_attached(_LANDED_FOLDER).filter(lit(was_published)),
                destination,
            )
        )

    def ledger(self) -> DataFrame:
        """Return ``source_file``, ``size`` and ``landed_at`` for every ingested file, including blank and empty ones."""
        return self._totals.table.attached(
            FILE_LEDGER, like=files_to_dataframe(self._spark, [])
        )

    def flights(self) -> DataFrame:
        """Return the ingested records in the schema that the audits and reports expect."""
        return self._totals.table.attached(_LANDED_FOLDER)

    def _report(self, landed: DataFrame, destination: Destination) -> DataFrame:
        new_by_month = cast_and_flag_flights(landed, self._rules).groupBy(_MONTH_KEYS)
        published_by_month = read_catalog_table(
            self._spark, AIRLINE_TABLE, destination.database
        ).groupBy(_MONTH_KEYS)
        return join_groups(
            new_by_month.agg(
                count_distinct("file_id").alias("new_files"),
                count("*").alias("new_flights"),
            ),
            published_by_month.agg(
                count("*").alias("published_rows"),
                F.sum("total_flights").alias("published_flights"),
                avg(HEALTH).alias("avg_health"),
            ),
            _MONTH_KEYS,
        )
