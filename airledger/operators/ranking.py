"""Ranking and top-N selection over aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Floating-point sums depend on summation order, so scores within this tolerance count as tied.
TIE_TOLERANCE = 1e-9


def rank_with_tolerance(score: str, partition_by: Sequence[str]) -> Column:
    """Return 1 plus the number of rows in the group that score over ``TIE_TOLERANCE`` higher; null for a null score."""
    group_window = f"PARTITION BY {', '.join(partition_by)}"
    lower_or_tied_window = f"{group_window} ORDER BY {score} RANGE BETWEEN UNBOUNDED PRECEDING AND {TIE_TOLERANCE}D FOLLOWING"
    higher_count = f"count({score}) OVER ({group_window}) - count({score}) OVER ({lower_or_tied_window})"
    return expr(
        f"CASE WHEN {score} IS NOT NULL THEN CAST(1 + {higher_count} AS INT) END"
    )


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``place`` column.

    Spark also applies the limit within each task, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)
