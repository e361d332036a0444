"""Runs of consecutive days or months (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import row_number


def group_by_run(
    steps: DataFrame, keys: Sequence[str], position: Column
) -> GroupedData:
    """Group rows by ``keys`` and ``run``, which identifies a sequence of consecutive integer ``position`` values.

    ``steps`` must have one row per key and position, so the date range bounds the number of rows per key.
    """
    run_id = position - row_number().over(Window.partitionBy(*keys).orderBy(position))
    return steps.withColumn("run", run_id).groupBy(*keys, "run")
