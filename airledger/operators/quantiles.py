"""Exact quantiles computed without sorting individual flights.

Flights are first counted per distinct value, using partial aggregation before the shuffle. A measure
recorded in minutes has a few thousand distinct values regardless of the number of flights, and its quantiles
come from the cumulative counts. Groups with much higher cardinality use iterative histogram refinement.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airledger.functions.punctuality import row_count
from airledger.operators.joins import join_groups
from airledger.operators.sizing import dispatch_by_group_size
from airledger.sources.scratch import iterate

# Maximum number of value-count rows per group to sort in a single task.
TASK_VALUES = 2_000_000
_NUM_BINS = 4096


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, as ``flights``."""
    return df.groupBy(*columns).agg(row_count().alias("flights"))


def with_percentiles(
    counts: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Add one column per entry of ``percentiles`` (1 to 100) to a ``value_counts`` result.

    Uses the nearest-rank method: the smallest ``value`` with at least that percent of the group at or below it.
    """
    ranks = {
        name: f"(_all * {percentile} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    return _with_values_at_ranks(counts, keys, value, ranks)


def with_median(
    counts: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group median to a ``value_counts`` result, averaging the middle two values for an even count."""
    ranks = {"_lower": "(_all + 1) div 2", "_upper": "_all div 2 + 1"}
    return (
        _with_values_at_ranks(counts, keys, value, ranks)
        .withColumn(name, expr("(_lower + _upper) / 2"))
        .drop(*ranks)
    )


def _with_values_at_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Add the value at each rank. Ranks are 1-based SQL expressions over ``_all``, the group's flight count."""
    strategies = (
        partial(strategy, keys=keys, value=value, ranks=ranks)
        for strategy in (_select_ranks_by_sort, _select_ranks_by_histogram)
    )
    return dispatch_by_group_size(counts, keys, TASK_VALUES, *strategies)


def _select_ranks_by_sort(
    counts: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, str]
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_columns = {
        "_reached": F.sum("flights").over(running_window),
        "_all": F.sum("flights").over(full_window),
    }
    rank_values = {
        name: expr(f"min(if(_reached >= {rank}, {value}, NULL))").over(full_window)
        for name, rank in ranks.items()
    }
    return (
        counts.withColumns(count_columns).withColumns(rank_values).drop(*count_columns)
    )


def _select_ranks_by_histogram(
    counts: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Repeatedly bin the value range and keep the bin containing each rank, until a single value remains."""
    range_aggs = (
        F.sum("flights").alias("_all"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    # Each endpoint gets its own bin, so that even an infinite range shrinks.
    bin_key = expr(
        f"struct({value} = _low, {value} = _high, width_bucket({value}, _low, _high, {_NUM_BINS}))"
    )
    preceding_count = F.sum("_all").over(
        Window.partitionBy(*keys, "_name").orderBy("_low")
    ) - col("_all")

    def refine_ranges(ranges: DataFrame) -> DataFrame:
        in_range = join_groups(counts, ranges, keys).filter(
            f"{value} BETWEEN _low AND _high"
        )
        bins = in_range.groupBy(*keys, "_name", "_rank", bin_key.alias("_slice")).agg(
            *range_aggs
        )
        return (
            bins.withColumn("_rank", col("_rank") - preceding_count)
            .filter("_rank BETWEEN 1 AND _all")
            .drop("_slice")
        )

    stack_args = ", ".join(f"'{name}', {rank}" for name, rank in ranks.items())
    initial_ranges = (
        counts.groupBy(*keys)
        .agg(*range_aggs)
        .selectExpr("*", f"stack({len(ranks)}, {stack_args}) AS (_name, _rank)")
    )
    converged = iterate(
        initial_ranges,
        refine_ranges,
        until=lambda ranges, _: ranges.filter("_low < _high").isEmpty(),
    )
    return join_groups(
        counts, converged.groupBy(*keys).pivot("_name", list(ranks)).min("_low"), keys
    )
