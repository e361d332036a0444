"""Change detection between refreshes of the airline table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from airledger.columns import ROUTE_MONTH_KEYS
from airledger.functions.scores import HEALTH
from airledger.operators.ranking import TIE_TOLERANCE
from airledger.operators.scoring import add_scores
from airledger.operators.summary import sum_by_keys, summarize_totals, totals


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the groups ``added``, ``removed`` or ``restated`` between two snapshots of the airline table.

    Uses a union and aggregation instead of a join, so a group that was fanned out on both sides
    by a duplicate lookup code still yields one row.
    """
    old, new = (
        table.selectExpr(
            *ROUTE_MONTH_KEYS,
            f"total_flights AS flights_{suffix}",
            f"{HEALTH} AS health_{suffix}",
        )
        for table, suffix in ((before, "before"), (after, "after"))
    )
    metric_columns = (
        "flights_before",
        "flights_after",
        "health_before",
        "health_after",
    )
    groups = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*ROUTE_MONTH_KEYS)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )
    return _classify_changes(groups)


def get_changes_since(flights: DataFrame, last_refresh: datetime) -> DataFrame:
    """Preview the ``diff_snapshots`` result of publishing the typed flights landed at or after ``last_refresh``.

    One scan builds both snapshots: all flights count towards "after", and earlier ones also towards "before".
    """
    partial_totals = totals(
        flights.withColumn("earlier", col("landed_at") < last_refresh),
        (*ROUTE_MONTH_KEYS, "earlier"),
    )
    exploded = partial_totals.withColumn(
        "earlier", expr("explode(array_distinct(array(earlier, false)))")
    )
    snapshots = add_scores(
        summarize_totals(
            sum_by_keys(exploded, (*ROUTE_MONTH_KEYS, "earlier")),
            (*ROUTE_MONTH_KEYS, "earlier"),
        )
    )
    metric_aggs = (
        F.max(when(col("earlier") == (suffix == "before"), col(column))).alias(
            f"{name}_{suffix}"
        )
        for name, column in (("flights", "total_flights"), ("health", HEALTH))
        for suffix in ("before", "after")
    )
    return _classify_changes(snapshots.groupBy(*ROUTE_MONTH_KEYS).agg(*metric_aggs))


def _classify_changes(groups: DataFrame) -> DataFrame:
    has_changed = expr(f"""flights_before != flights_after
            OR (health_before IS NULL) != (health_after IS NULL)
            OR abs(health_after - health_before) > {TIE_TOLERANCE}""")
    change_type = (
        when(isnull("flights_before"), "added")
        .when(isnull("flights_after"), "removed")
        .when(has_changed, "restated")
    )
    return groups.withColumn("change", change_type).filter("change IS NOT NULL")
