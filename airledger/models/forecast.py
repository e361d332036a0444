"""Reliability forecasts per carrier and origin airport."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, avg, col, explode, lit, trunc

from airledger.functions.punctuality import reliability_points, row_count
from airledger.models.additive import AdditiveModel, Factor
from airledger.operators.cleaning import drop_nulls
from airledger.sources.scratch import Scratch

_CARRIER_ORIGIN_KEYS = ("op_carrier", "origin")

# Most carrier-origin pairs have too few flights for a stable estimate, so that effect is fitted last and shrunk most.
_FACTORS = (
    Factor("season", "month(month_start) - 1", half_trust=1000, bands=12),
    Factor("airline", "op_carrier", half_trust=100),
    Factor("airport", "origin", half_trust=300),
    Factor("pair", "struct(op_carrier, origin)", half_trust=1500),
)


def forecast_reliability(flights: DataFrame, start: date, months: int = 3) -> DataFrame:
    """Return forecast and actual reliability for ``months`` months, beginning with the month of ``start``.

    The model is trained only on earlier flights. Each forecast is the overall baseline plus the effects
    of the calendar month, carrier, origin and carrier-origin pair.
    """
    start, scratch = start.replace(day=1), Scratch(flights.sparkSession)
    monthly = scratch.snapshot(
        drop_nulls(flights, "flight_date", *_CARRIER_ORIGIN_KEYS)
        .groupBy(
            *_CARRIER_ORIGIN_KEYS, trunc("flight_date", "month").alias("month_start")
        )
        .agg(
            row_count().alias("flights"), avg(reliability_points()).alias("reliability")
        )
    )
    history = monthly.filter(col("month_start") < start)
    model = AdditiveModel.fit(
        history, "reliability", [_FACTORS], scratch.child("model"), weight="flights"
    )
    forecast_months = array(
        *(add_months(lit(start), offset) for offset in range(months))
    )
    future_df = (
        history.select(*_CARRIER_ORIGIN_KEYS)
        .distinct()
        .withColumn("month_start", explode(forecast_months))
    )
    return (
        model.predict(future_df, "forecast")
        .join(monthly, [*_CARRIER_ORIGIN_KEYS, "month_start"], "left")
        .selectExpr(
            *_CARRIER_ORIGIN_KEYS,
            "month(month_start) AS month",
            "zeroifnull(flights) AS actual_flights",
            "reliability AS actual_reliability",
            "least(greatest(forecast, 0), 100) AS forecast_reliability",
        )
    )
