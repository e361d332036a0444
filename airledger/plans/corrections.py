"""The current version of every flight, maintained by upserting resends and corrections."""

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, struct, unix_date, when

from airledger.columns import DELIVERY_COLUMNS, FLIGHT_KEYS, MEASURE_COLUMNS
from airledger.functions.dates import day_period
from airledger.functions.parsing import empty_as_null, iso_date
from airledger.operators.cleaning import drop_nulls, cast_and_flag_flights
from airledger.operators.periods import key_bucket
from airledger.plans.intake import (
    delivery_fingerprint,
    filter_new_deliveries,
    record_hash,
    read_unprocessed_flights,
)
from airledger.sources.period_table import PeriodTable, generate_change_id

# The highest version of each flight is kept. This is a total order, so the result is independent of batching.
_VERSION_COLUMNS = ("landed_at", "file_id", *MEASURE_COLUMNS)
# Dates are collected as epoch days because Python's date range is narrower than Spark's.
_DAY_COUNTS_SCHEMA = pa.schema(
    {"flight_date": pa.date32(), "bucket": pa.int64(), "count": pa.int64()}
)


class CurrentFlightsTable:
    """A table with one row per flight, partitioned by day, and a reject folder for rows with missing keys."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = PeriodTable(spark, location, day_period("flight_date"))

    def upsert(self, raw: DataFrame) -> None:
        """Upsert the new deliveries in ``raw``, rewriting only the affected day partitions."""
        change_id = generate_change_id()
        fingerprints, observation = _fingerprint_deliveries_with_day_counts(raw)
        new_records = filter_new_deliveries(raw, self._table, change_id, fingerprints)
        # The daily counts cover all deliveries, so they are valid only if none was a replay.
        self._apply(
            new_records,
            change_id,
            _get_observed_counts(observation) if new_records is raw else None,
        )

    def upsert_landed(self, data_dir: str) -> None:
        """Upsert the landed flights without reopening files that were already processed."""
        change_id = generate_change_id()
        self._apply(
            read_unprocessed_flights(data_dir, self._table, change_id), change_id
        )

    def read(self) -> DataFrame:
        """Return each flight with the file ID and measures of its latest version, plus ``rows_received``."""
        return self._table.read().drop("landed_at")

    def rejects(self) -> DataFrame:
        """Return the rejected rows in their raw form."""
        return self._table.attached("rejects")

    def _apply(
        self,
        new_records: DataFrame | None,
        change_id: str,
        counts: list[Row] | None = None,
    ) -> None:
        if new_records is None:
            return
        self._table.attach(
            "rejects", _get_rows_with_missing_keys(new_records), change_id
        )
        updates = drop_nulls(
            cast_and_flag_flights(new_records), *FLIGHT_KEYS
        ).selectExpr(*FLIGHT_KEYS, *_VERSION_COLUMNS, "1L AS rows_received")
        if counts is None:
            epoch_day = unix_date("flight_date").alias("flight_date")
            counts = (
                updates.groupBy(epoch_day, key_bucket(FLIGHT_KEYS)).count().collect()
            )
        bucket_counts = new_records.sparkSession.createDataFrame(
            pa.Table.from_pylist([*map(Row.asDict, counts)], _DAY_COUNTS_SCHEMA)
        )
        self._table.keep_greatest(
            updates, FLIGHT_KEYS, "rows_received", change_id, bucket_counts.coalesce(1)
        )


def _fingerprint_deliveries_with_day_counts(
    raw: DataFrame,
) -> tuple[DataFrame, Observation]:
    """Return delivery fingerprints and an observation of flight ``counts`` per day and bucket from the same pass.

    The date range bounds the number of counts. Rows with an incomplete flight key are not counted.
    """
    has_all_keys = expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEYS))
    hashed = cast_and_flag_flights(raw.withColumn("row_hash", record_hash())).select(
        *DELIVERY_COLUMNS,
        "row_hash",
        when(has_all_keys, unix_date("flight_date")).alias("flight_date"),
        key_bucket(FLIGHT_KEYS),
    )
    day_keys = ("flight_date", "bucket")
    aggregated = hashed.groupingSets(
        [DELIVERY_COLUMNS, day_keys], *DELIVERY_COLUMNS, *day_keys
    ).agg(delivery_fingerprint(col("row_hash")), count("*").alias("count"))
    observation = Observation()
    day_count = when(col("flight_date").isNotNull(), struct(*_DAY_COUNTS_SCHEMA.names))
    # Deduplicate with collect_set, since a retried task reports its counts again.
    observed = aggregated.observe(observation, collect_set(day_count).alias("counts"))
    return (
        observed.filter("bucket IS NULL").select(*DELIVERY_COLUMNS, "content"),
        observation,
    )


def _get_observed_counts(observation: Observation) -> list[Row] | None:
    """Return the observed counts, or None if absent: Spark prunes an empty step and then fails to report its metrics."""
    try:
        return observation.get.get("counts")
    except Py4JJavaError:
        return None


def _get_rows_with_missing_keys(raw: DataFrame) -> DataFrame:
    has_missing_key = iso_date("fl_date").isNull()
    for name in FLIGHT_KEYS[1:]:
        has_missing_key |= empty_as_null(name).isNull()
    return raw.filter(has_missing_key)
