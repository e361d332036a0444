"""Punctuality cube with all subtotals, for drill-down reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, grouping_id

from airledger.operators.summary import ON_TIME_PERCENTS, summarize_totals, totals

DIMENSIONS = ("year", "month", "op_carrier", "origin")


def build_punctuality_cube(flights: DataFrame) -> DataFrame:
    """Aggregate punctuality metrics over every grouping set of ``DIMENSIONS``.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension. It distinguishes
    subtotals from groups with a null key. Flights are pre-aggregated at the finest grain, so the
    cube's 16x row expansion applies only to the aggregated rows.
    """
    base_totals = totals(flights, DIMENSIONS)
    sum_exprs = (
        expr(f"sum({name}) AS {name}")
        for name in base_totals.columns
        if name not in DIMENSIONS
    )
    cube = base_totals.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    keys = ("rolled_up", *DIMENSIONS)
    return summarize_totals(cube, keys).select(
        *keys, "total_flights", *ON_TIME_PERCENTS, "avg_dep_delay", "avg_arr_delay"
    )
