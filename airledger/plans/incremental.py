"""Incremental refresh of the published tables from new deliveries.

Means are not additive, so the underlying sums and counts are stored instead. New flights are merged into
these totals and only the affected months are republished, so the cost does not grow with flight history.
"""

import hashlib
import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from airledger.columns import ROUTE_MONTH_KEYS
from airledger.functions.dates import period
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.operators.naming import Lookups, attach_names
from airledger.operators.summary import sum_by_keys, summarize_totals, totals
from airledger.plans.intake import filter_new_deliveries, read_unprocessed_flights
from airledger.plans.publishing import (
    Destination,
    ProgressCallback,
    log_written,
    publish_months,
)
from airledger.rules import STANDARD_RULES, Rules
from airledger.sources.period_table import PeriodTable, generate_change_id
from airledger.sources.scratch import Scratch
from airledger.sources.storage import Folder

_RULES_FILE = "rules.json"


class RouteTotals:
    """Persisted sums and counts per month, route and carrier."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = STANDARD_RULES
    ):
        """Open the totals at ``location``. Apart from weights, ``rules`` must match those used to create them."""
        _ensure_rules_unchanged(Folder(spark, location), rules)
        self.table = PeriodTable(spark, location, period("year", "month"))
        self._rules = rules

    def add_deliveries(self, raw: DataFrame) -> None:
        """Add the deliveries in ``raw`` that have not been processed yet."""
        change_id = generate_change_id()
        new_records = filter_new_deliveries(raw, self.table, change_id)
        if new_records is not None:
            self.add_batch(new_records, change_id)

    def add_landed(self, data_dir: str) -> None:
        """Add new deliveries from the landed flights without reopening files that were already processed."""
        change_id = generate_change_id()
        raw = read_unprocessed_flights(data_dir, self.table, change_id)
        if raw is not None:
            self.add_batch(raw, change_id)

    def add_batch(self, raw: DataFrame, change_id: str) -> None:
        """Add all of ``raw`` to the totals, unless ``change_id`` has already been applied."""

        def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
            existing = stored.select(*new.columns).withColumn("added_flights", lit(0))
            return sum_by_keys(existing.unionByName(new), ROUTE_MONTH_KEYS).withColumn(
                "added_by", lit(change_id)
            )

        if not self.table.has_applied(change_id):
            batch_totals = totals(cast_and_flag_flights(raw, self._rules)).withColumn(
                "added_flights", col("total_flights")
            )
            with Scratch(self.table.spark) as scratch:
                # Merging into existing data reads the batch totals twice: to find the affected months, then to add them.
                self.table.merge(
                    (
                        scratch.snapshot(batch_totals)
                        if self.table.last_change
                        else batch_totals
                    ),
                    merge_totals,
                    change_id,
                )

    def summary(self, months: list[int] | None = None) -> DataFrame:
        """Return the current monthly route summary for ``months`` (``yyyymm``), or for all months by default."""
        return summarize_totals(self.table.read(months))

    def last_added(self) -> DataFrame:
        """Return every group with its ``added_flights`` count from the latest batch."""
        added_flights = when(
            col("added_by") == self.table.last_change, col("added_flights")
        ).otherwise(0)
        return self.table.read().select(
            *ROUTE_MONTH_KEYS, added_flights.alias("added_flights")
        )

    def publish(
        self,
        lookups: Lookups,
        destination: Destination,
        on_written: ProgressCallback = log_written,
    ) -> bool:
        """Publish months whose totals changed, or all if a lookup or weight changed. Return False if nothing changed."""
        weights = self._rules.weights
        config_fingerprint = f"{_hash_lookups(lookups)} {weights}"
        periods = self.table.periods().items()
        fingerprints = {
            month: hashlib.sha256(
                f"{folder} {config_fingerprint}".encode()
            ).hexdigest()[:32]
            for month, folder in periods
        }

        def build_customers_for_months(months: list[int] | None) -> DataFrame:
            return attach_names(self.summary(months), lookups)

        return publish_months(
            self.table.spark,
            build_customers_for_months,
            fingerprints,
            destination,
            weights,
            on_written,
        )


def merge_deliveries(
    raw: DataFrame,
    lookups: Lookups,
    route_totals: RouteTotals,
    destination: Destination,
) -> None:
    """Update the published tables with the deliveries in ``raw``.

    Publishes even if no delivery is new, since an earlier run may have failed between merging and publishing.
    """
    route_totals.add_deliveries(raw)
    route_totals.publish(lookups, destination)


def _hash_lookups(lookups: Lookups) -> str:
    """Return a hash that changes whenever any lookup entry changes."""
    entries = (
        lookup.select(to_json(struct(lit(name), "*")))
        for name, lookup in lookups._asdict().items()
    )
    return str(
        reduce(DataFrame.union, entries)
        .agg(F.sum(xxhash64("*").cast("decimal(20)")))
        .first()[0]
    )


def _ensure_rules_unchanged(folder: Folder, rules: Rules) -> None:
    """Persist the rules on first use and raise if they later differ.

    Totals computed under different rules must not be merged. Weights apply after aggregation, so they may change.
    """
    aggregation_rules = {
        name: value for name, value in asdict(rules).items() if name != "weights"
    }
    if not folder.names(_RULES_FILE):
        folder.create_text(_RULES_FILE, json.dumps(aggregation_rules))
    elif json.loads(folder.read_text(_RULES_FILE)) != aggregation_rules:
        raise ValueError(
            f"the totals at {folder.location} were counted under other rules; start new ones"
        )
