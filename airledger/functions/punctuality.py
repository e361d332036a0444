"""On-time flags and the counts and percentages derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from airledger.rules import ON_TIME_MINUTES, STANDARD_WEIGHTS, Weights


def on_time(
    delay_column: str,
    threshold: float = ON_TIME_MINUTES,
    *,
    whole_minutes: bool = False,
) -> Column:
    """Return 1 if ``delay_column`` is at most ``threshold``, otherwise 0. A null delay counts as late."""
    minutes_sql = (
        f"`{delay_column}` - `{delay_column}` % 1"
        if whole_minutes
        else f"`{delay_column}`"
    )
    return expr(f"if({minutes_sql} <= {float(threshold)}D, 1, 0)")


def row_count() -> Column:
    """Return an aggregate expression that counts rows."""
    return expr("count(*)")


def on_time_pct(flag_column: str) -> Column:
    """Return an aggregate expression for the percentage of rows where the 0/1 ``flag_column`` is 1."""
    return expr(f"avg(`{flag_column}`) * 100")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return try_divide(part, total) * 100


def reliability_points(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return a flight's reliability points. A group's score is the mean of its flights' points.

    With the standard weights the points are whole numbers, so their sums are exact, and groups
    that are mathematically tied get exactly the same score.
    """
    return col("on_time_arr") * (100 * weights.arrival) + col("on_time_dep") * (
        100 * weights.departure
    )
