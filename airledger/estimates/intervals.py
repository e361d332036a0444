"""Confidence intervals for monthly carrier reliability."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    lit,
    pandas_udf,
    shiftrightunsigned,
    xxhash64,
)

from airledger.columns import CARRIER_MONTH_KEYS
from airledger.functions.punctuality import reliability_points, row_count
from airledger.operators.cleaning import drop_nulls
from airledger.rules import STANDARD_WEIGHTS

# All combinations of (on_time_arr, on_time_dep).
_OUTCOMES = ((0, 0), (0, 1), (1, 0), (1, 1))


def bootstrap_reliability_intervals(
    flights: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each carrier's monthly reliability.

    Each flight has one of four outcomes, so resampling a month's flights with replacement is a single
    multinomial draw. Spark aggregates the four counts, making the cost of a resample independent of
    the number of flights. Each carrier-month has its own seed, so the bounds are reproducible.
    """
    points = np.array(_OUTCOMES) @ (
        100 * STANDARD_WEIGHTS.arrival,
        100 * STANDARD_WEIGHTS.departure,
    )
    quantile_levels = ((1 - confidence) / 2, (1 + confidence) / 2)

    @pandas_udf("ci_low DOUBLE, ci_high DOUBLE")
    def bootstrap_interval(outcome_counts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        intervals = []
        for counts, group_seed in zip(outcome_counts, seeds):
            total = counts.sum()
            draws = np.random.default_rng(group_seed).multinomial(
                total, counts / total, num_resamples
            )
            intervals.append(np.quantile(draws @ points / total, quantile_levels))
        return pd.DataFrame(intervals, columns=["ci_low", "ci_high"])

    count_exprs = (
        expr(f"count_if(on_time_arr = {arr} AND on_time_dep = {dep})")
        for arr, dep in _OUTCOMES
    )
    monthly_stats = (
        drop_nulls(flights, "flight_date", "op_carrier")
        .groupBy(*CARRIER_MONTH_KEYS)
        .agg(
            row_count().alias("flights"),
            avg(reliability_points()).alias("reliability"),
            array(*count_exprs).alias("counts"),
        )
    )
    interval = bootstrap_interval(
        "counts", shiftrightunsigned(xxhash64(lit(seed), *CARRIER_MONTH_KEYS), 1)
    )
    return monthly_stats.withColumn("interval", interval).select(
        *CARRIER_MONTH_KEYS, "flights", "reliability", "interval.*"
    )
