"""Helpers for joining small or one-row-per-key tables to data with potentially skewed keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BROADCAST_THRESHOLD_KEY = "spark.airledger.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within the threshold.

    A table of unknown size is treated as too large. The threshold is separate from Spark's auto-broadcast
    threshold, which clusters often disable, because the alternative here is shuffling all flights.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return broadcast(df) if size_bytes <= threshold else df


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``join_null_safe``, broadcasting ``groups`` if it is small."""
    return join_null_safe(df, broadcast_if_small(groups), keys, how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, as they do in ``groupBy``.

    In a shuffle join, adaptive query execution splits a skewed key across tasks. It skips this optimization if an
    adjacent aggregate shares the join's partitioning, which cannot happen because this join partitions by derived keys.
    """
    key_aliases = {key: f"{key}_{uuid.uuid4().hex}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
