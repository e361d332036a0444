"""Size-based selection of execution strategies and partition counts. The choice never affects the result."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.operators.joins import join_groups
from airledger.sources.scratch import snapshot

GroupTransform = Callable[[DataFrame], DataFrame]

# Target rows per task for sorts and aggregations: a few hundred megabytes of flight data.
TASK_ROWS = 500_000


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_task_rows: int,
    transform_small: GroupTransform,
    transform_large: GroupTransform,
) -> DataFrame:
    """Apply ``transform_small`` to groups of at most ``max_task_rows`` rows and ``transform_large`` to the rest.

    ``transform_small`` may shuffle a whole group into one task, which is by far the fastest option
    for small groups. ``transform_large`` must not, and runs only if a large group exists.
    """
    rows = snapshot(rows)
    large_keys = rows.groupBy(*keys).count().filter(col("count") > max_task_rows)
    if large_keys.isEmpty():
        return transform_small(rows)
    small_groups, large_groups = (
        snapshot(join_groups(rows, large_keys, keys, how)) for how in ("anti", "semi")
    )
    return transform_small(small_groups).unionByName(transform_large(large_groups))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores, by ``keys`` or round-robin, ahead of a high fan-out step.

    Otherwise Spark would size the stage by its small input and run it as a single task.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that splits ``rows`` into at most ``TASK_ROWS`` each, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
