"""Predict the probability of an on-time arrival from a flight's date, carrier, airports and weather."""

from pyspark.sql import DataFrame

from airledger.models.additive import AdditiveModel
from airledger.models.factors import (
    CALENDAR_FACTORS,
    DEST_WEATHER_FACTORS,
    NETWORK_FACTORS,
    ORIGIN_WEATHER_FACTORS,
)


def train(flights: DataFrame, model_path: str) -> AdditiveModel:
    """Fit and save the model. Weather is fitted first so that airport effects do not absorb local climate."""
    stages = [
        (*ORIGIN_WEATHER_FACTORS, *DEST_WEATHER_FACTORS, *CALENDAR_FACTORS),
        NETWORK_FACTORS,
    ]
    return AdditiveModel.fit(flights, "on_time_arr", stages, model_path, logistic=True)


def score(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Add the predicted on-time probability to ``flights`` as ``on_time_chance``."""
    return model.predict(flights, "on_time_chance")
