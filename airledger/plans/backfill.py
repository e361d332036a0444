"""A summary table partitioned by month, with backfills for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.dates import period, periods_between
from airledger.functions.parsing import date_range_prefilter
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.operators.summary import summarize
from airledger.rules import STANDARD_RULES, Rules
from airledger.sources.period_table import PeriodTable, generate_change_id


def get_summary_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the monthly route summary table stored at ``location``."""
    return PeriodTable(spark, location, period("year", "month"))


def overwrite_summary(
    raw: DataFrame, table: PeriodTable, rules: Rules = STANDARD_RULES
) -> None:
    """Overwrite all of ``table`` with the summary of ``raw``."""
    table.replace(
        summarize(cast_and_flag_flights(raw, rules)),
        table.periods(),
        generate_change_id(),
    )


def backfill(
    raw: DataFrame,
    table: PeriodTable,
    start_month: int,
    end_month: int,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Rebuild the partitions from ``start_month`` to ``end_month`` (``yyyymm``, inclusive) using ``raw``.

    Months in the range with no flights end up empty. Files for other months are not touched.
    """
    months = periods_between(start_month, end_month)
    if not months or (months[0], months[-1]) != (start_month, end_month):
        raise ValueError(f"{start_month} to {end_month} is not a range of months")
    bounds = (
        f"{month // 100:04d}-{month % 100:02d}"
        for month in (start_month, end_month + 1)
    )
    candidates = (
        raw
        if rules.date_format
        else raw.filter(date_range_prefilter("fl_date", *bounds))
    )
    flights = cast_and_flag_flights(candidates, rules).filter(
        period("year", "month").between(start_month, end_month)
    )
    table.replace(summarize(flights), months, generate_change_id())
