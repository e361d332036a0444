"""Route and carrier combinations with the most late arrivals (heavy hitters)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airledger.columns import CODE_COLUMNS
from airledger.functions.punctuality import row_count
from airledger.operators.cleaning import drop_nulls
from airledger.rules import ON_TIME_MINUTES
from airledger.sources.scratch import snapshot


def find_late_hot_spots(
    flights: DataFrame, min_share: float = 0.001, late_minutes: float = ON_TIME_MINUTES
) -> DataFrame:
    """Return the route and carrier combinations with more than ``min_share`` of all late arrivals.

    The counts are exact. Key cardinality is low enough that each task's partial counts are as small
    as a frequency sketch of useful precision, and no second pass is needed to recover the keys.
    """
    late_flights = drop_nulls(flights, *CODE_COLUMNS).filter(
        col("arr_delay") > late_minutes
    )
    counts = snapshot(
        late_flights.groupBy(*CODE_COLUMNS).agg(row_count().alias("late_flights"))
    )
    counts_with_total = counts.withColumn(
        "all_late_flights", counts.agg(F.sum("late_flights")).scalar()
    )
    return counts_with_total.filter(
        col("late_flights") / col("all_late_flights") > min_share
    )
