"""Predict a flight's arrival delay from features available at take-off.

Departure delay carries over almost one-to-one, so the model learns only the minutes that a
flight gains or loses after leaving the gate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airledger.models.additive import AdditiveModel
from airledger.models.factors import (
    DEST_WEATHER_FACTORS,
    NETWORK_FACTORS,
    binned_factor,
)
from airledger.operators.cleaning import drop_nulls

_TAKE_OFF_FACTORS = (
    binned_factor("taxi_out", 8, 85, 18),
    binned_factor("dep_delay", -15, 15, 2),
)


def train(
    flights: DataFrame, location: str, max_change_minutes: float = 90
) -> AdditiveModel:
    """Fit and save the model, using flights with non-null departure and arrival delays.

    The target is clipped to +/- ``max_change_minutes`` so that diversions and data entry errors don't distort the fit.
    """
    delay_change = f"least(greatest(arr_delay - dep_delay, -{max_change_minutes}), {max_change_minutes})"
    stages = [(*_TAKE_OFF_FACTORS, *DEST_WEATHER_FACTORS), NETWORK_FACTORS]
    return AdditiveModel.fit(
        drop_nulls(flights, "dep_delay", "arr_delay"), delay_change, stages, location
    )


def score(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Return departed flights (non-null ``dep_delay``) with ``predicted_delay`` appended."""
    scored = model.predict(drop_nulls(flights, "dep_delay"), "change")
    return scored.withColumn("predicted_delay", col("dep_delay") + col("change")).drop(
        "change"
    )
