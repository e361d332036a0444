"""Model queries over a directory of landed tables. Trained models are saved to a scratch directory."""

from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import FLIGHT_KEYS
from airledger.models import (
    arrival_delay,
    attribution,
    forecast,
    on_time,
    segments,
    weather_sensitivity,
)
from airledger.models.additive import AdditiveModel
from airledger.operators.cleaning import split_by_date
from airledger.sources.scratch import Scratch
from airledger.sources.tables import read_flights, read_table


def on_time_arrival_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on flights before ``scored_from`` and predict on-time arrival probability from that date on."""
    predictions = _train_and_score(
        on_time, read_table(spark, data_dir, "flights"), scored_from
    )
    return predictions.select("file_id", *FLIGHT_KEYS, "on_time_arr", "on_time_chance")


def arrival_delay_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on flights before ``scored_from`` and predict arrival delay, as of take-off, from that date on."""
    predictions = _train_and_score(
        arrival_delay, read_table(spark, data_dir, "flights"), scored_from
    )
    return predictions.select(
        "file_id", *FLIGHT_KEYS, "dep_delay", "arr_delay", "predicted_delay"
    )


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose arrival delay into carrier, airport and month effects, each controlling for the others."""
    return attribution.estimate_delay_effects(read_flights(spark, data_dir))


def weather_sensitivity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's minutes of departure delay per unit of precipitation and wind speed."""
    return weather_sensitivity.fit_airport_models(read_flights(spark, data_dir))


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster route-carrier combinations into six operating profiles."""
    return segments.segment_routes(read_flights(spark, data_dir))


def reliability_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Return three months of forecast and actual reliability per carrier and origin."""
    return forecast.forecast_reliability(read_flights(spark, data_dir), start)


def _train_and_score(
    model_module: ModuleType, raw_df: DataFrame, scored_from: date
) -> DataFrame:
    train_df, test_df = split_by_date(raw_df, scored_from)
    model_path = Scratch(raw_df.sparkSession).child("model")
    model_module.train(train_df, model_path)
    return model_module.score(
        AdditiveModel.load(raw_df.sparkSession, model_path), test_df
    )
