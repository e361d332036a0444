"""Aggregate rows by key and repartition them for a period-partitioned table in a single shuffle."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from airledger.operators import sizing
from airledger.sources.parquet import PERIOD_COLUMN

# Number of hash buckets per period used to detect skew: a hot key shows up as an oversized bucket.
_NUM_BUCKETS = 16


class PeriodSize(NamedTuple):
    """Row counts for a period and for its largest hash bucket."""

    rows: int
    fullest: int


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash ``bucket`` for a row's ``keys``."""
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).alias("bucket")


def count_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per ``PERIOD_COLUMN`` and hash bucket. The result size is bounded by the number of periods."""
    return df.groupBy(PERIOD_COLUMN, key_bucket(keys)).count()


def collect_period_sizes(bucket_counts: DataFrame) -> dict[int, PeriodSize]:
    """Aggregate ``bucket_counts`` into per-period sizes and collect them to the driver."""
    period_stats = (
        bucket_counts.groupBy(PERIOD_COLUMN)
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    return {
        period: PeriodSize(num_rows, max_bucket_rows)
        for period, num_rows, max_bucket_rows in period_stats
    }


def add_stored_counts(
    sizes: Mapping[int, PeriodSize], stored_counts: Mapping[int, int]
) -> dict[int, PeriodSize]:
    """Add ``stored_counts`` to ``sizes``. Stored rows have unique keys, so they spread evenly across buckets."""
    return {
        period: PeriodSize(
            num_rows + stored_counts.get(period, 0),
            max_bucket_rows + stored_counts.get(period, 0) // _NUM_BUCKETS,
        )
        for period, (num_rows, max_bucket_rows) in sizes.items()
    }


def reduce_by_period(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    sizes: Mapping[int, PeriodSize] | None = None,
) -> DataFrame:
    """Aggregate to one row per ``PERIOD_COLUMN`` and key, ready for ``write_prepartitioned``. Periods must not be null.

    Periods are assigned consecutive row ranges, which are split into equal partitions of bounded size. A small period
    yields one or two files, a large one spans many partitions, and more data means more partitions rather than larger
    ones. Pass ``sizes`` for all periods to skip the counting pass.

    Each aggregate must be aliased to its input column and be safe to reapply to its own output, because periods
    with a hot key are pre-aggregated to avoid shuffling all of that key's rows to one task.
    """
    key_hash = xxhash64(*keys)
    if sizes is None:
        sizes = collect_period_sizes(count_buckets(df, keys))
    period_stats = sorted((period, *size) for period, size in sizes.items())
    if skewed_periods := [
        period
        for period, size, max_bucket_rows in period_stats
        if max_bucket_rows > max(sizing.TASK_ROWS, 2 * size / _NUM_BUCKETS)
    ]:
        is_skewed = col(PERIOD_COLUMN).isin(skewed_periods)
        df = (
            df.filter(is_skewed)
            .groupBy(PERIOD_COLUMN, *keys)
            .agg(*aggregates)
            .unionByName(df.filter(~is_skewed))
        )

    periods = [row[0] for row in period_stats]
    counts = [row[1] for row in period_stats]
    *offsets, total_rows = accumulate(counts, initial=0)
    schema = pa.schema(
        {PERIOD_COLUMN: pa.int32(), "_start": pa.int64(), "_size": pa.int64()}
    )
    period_ranges = df.sparkSession.createDataFrame(
        pa.table([periods, offsets, counts], schema=schema)
    )
    num_partitions = sizing.get_partition_count(df.sparkSession, total_rows)
    partition_id = (
        (col("_start") + pmod(key_hash, "_size")) * num_partitions / max(total_rows, 1)
    ).cast("int")
    partitioned_df = (
        df.join(broadcast(period_ranges), PERIOD_COLUMN, "left")
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
    )
    return (
        partitioned_df.groupBy(PERIOD_COLUMN, "_task", *keys)
        .agg(*aggregates)
        .drop("_task")
    )
