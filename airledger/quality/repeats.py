"""Detect duplicate files and flights, which are double-counted in the summary."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    broadcast,
    col,
    count_distinct,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from airledger.columns import (
    CARRIER_MONTH_KEYS,
    FLIGHT_KEYS,
    MEASURE_COLUMNS,
    RECORD_COLUMNS,
)
from airledger.functions.punctuality import reliability_points, row_count
from airledger.operators.cleaning import drop_nulls
from airledger.operators.joins import join_groups
from airledger.operators.quantiles import value_counts
from airledger.sources.scratch import snapshot

# Hashes are summed in three parts of this many bits to avoid overflow, even with a trillion records.
_HASH_PART_BITS = 21
# Number of 64-bit words in the duplicate-flight Bloom filter. Caps the broadcast row count for any input size.
_FILTER_WORDS = 2**20


def record_hash(seed: int) -> Column:
    """Return a seeded 64-bit hash of the raw record columns."""
    return xxhash64(lit(seed), *RECORD_COLUMNS)


def find_duplicate_files(
    raw: DataFrame, hash_fn: Callable[[int], Column] = record_hash
) -> DataFrame:
    """Find files that contain the same multiset of records as a previously landed file.

    Files are fingerprinted by summing record hashes. The sums are order-independent and support
    partial aggregation, which avoids moving a whole file to one partition or comparing files pairwise.
    Matches are then verified record by record. A hash collision triggers a retry with a new seed.
    """
    records = raw.fillna("", RECORD_COLUMNS)
    for seed in itertools.count():
        matches = snapshot(_match_by_hashes(records.withColumn("hash", hash_fn(seed))))
        if _have_identical_records(records, matches):
            return matches.filter("file_id != original_file_id").select(
                "file_id", "original_file_id", "records"
            )


def _match_by_hashes(records: DataFrame) -> DataFrame:
    """Return files that share a fingerprint, with each group's earliest file and file count."""
    hash_sums = (
        expr(
            f"sum(shiftright(hash, {part * _HASH_PART_BITS}) & {2**_HASH_PART_BITS - 1})"
        )
        for part in range(3)
    )
    fingerprints = snapshot(
        records.groupBy("file_id").agg(
            F.min("landed_at").alias("landed_at"),
            row_count().alias("records"),
            array(*hash_sums).alias("hashes"),
        )
    )
    hash_groups = fingerprints.groupBy("records", "hashes").agg(
        min_by("file_id", struct("landed_at", "file_id")).alias("original_file_id"),
        row_count().alias("files"),
    )
    return join_groups(
        fingerprints, hash_groups.filter("files > 1"), ["records", "hashes"]
    ).drop("hashes", "landed_at")


def _have_identical_records(records: DataFrame, matches: DataFrame) -> bool:
    """Check that each record occurs the same number of times in every file of its match group."""
    record_keys = ("original_file_id", "files", *RECORD_COLUMNS)
    matched_records = join_groups(records, matches, ["file_id"])
    record_counts = matched_records.groupBy(*record_keys, "file_id").agg(
        row_count().alias("copies")
    )
    return (
        record_counts.groupBy(*record_keys, "copies")
        .count()
        .filter("count != files")
        .isEmpty()
    )


def repeated_flights(flights: DataFrame) -> DataFrame:
    """Find duplicate flights and count their distinct source files and versions.

    Duplicates are rare, so a first pass finds them by shuffling only a hash of the flight key. A Bloom
    filter of those hashes then filters rows map-side, so only candidates are shuffled for the two
    distinct counts. Grouping by the exact key removes false positives.
    """
    hashed = flights.withColumn("identity_hash", xxhash64(*FLIGHT_KEYS))
    duplicate_hashes = hashed.groupBy("identity_hash").count().filter("count > 1")
    candidates = drop_nulls(
        _prefilter_by_hash(hashed, duplicate_hashes, "identity_hash"), *FLIGHT_KEYS
    )
    return (
        value_counts(
            candidates, *FLIGHT_KEYS, "file_id", *MEASURE_COLUMNS, "on_time_arr"
        )
        .groupBy(*FLIGHT_KEYS)
        .agg(
            F.sum("flights").alias("rows_received"),
            count_distinct("file_id").alias("files"),
            count_distinct(struct(*MEASURE_COLUMNS)).alias("versions"),
            (F.min("on_time_arr") < F.max("on_time_arr")).alias("verdict_differs"),
        )
        .filter("rows_received > 1")
    )


def _prefilter_by_hash(
    df: DataFrame, target_hashes: DataFrame, hash_column: str
) -> DataFrame:
    """Apply a broadcast Bloom filter of ``target_hashes`` without shuffling ``df``. May keep false positives."""
    word_index = expr(f"{hash_column} & {_FILTER_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = snapshot(
        target_hashes.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("word")) & (mask.bitwiseAND(col("bits")) == mask),
        "semi",
    )


def compute_duplicate_impact(flights: DataFrame) -> DataFrame:
    """Compute monthly carrier reliability before and after deduplicating to each flight's latest version.

    Rows with a null in the flight key are excluded from both, since they cannot be deduplicated.
    """
    latest_points = F.max(
        struct("landed_at", "file_id", "dep_delay", "arr_delay", "points")
    )["points"]
    flight_totals = (
        drop_nulls(flights, *FLIGHT_KEYS)
        .withColumn("points", reliability_points())
        .groupBy(*FLIGHT_KEYS, "year", "month")
        .agg(
            row_count().alias("rows_received"),
            F.sum("points").alias("points"),
            latest_points.alias("latest_points"),
        )
    )
    return flight_totals.groupBy(*CARRIER_MONTH_KEYS).agg(
        F.sum("rows_received").alias("rows_received"),
        row_count().alias("flights"),
        expr("sum(points) / sum(rows_received) AS counted_reliability"),
        avg("latest_points").alias("corrected_reliability"),
    )
