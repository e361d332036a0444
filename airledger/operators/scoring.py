"""Score columns for flight summaries."""

from pyspark.sql import DataFrame

from airledger.functions import scores
from airledger.rules import STANDARD_WEIGHTS, Weights


def add_scores(summary: DataFrame, weights: Weights = STANDARD_WEIGHTS) -> DataFrame:
    """Add the five score columns to a summary of any grain, leaving its existing means unchanged."""
    component_scores = {
        scores.FRICTION: scores.friction(),
        scores.BOTTLENECK: scores.bottleneck(),
        scores.RELIABILITY: scores.reliability(weights),
        scores.DISRUPTION: scores.weather_disruption(),
    }
    return summary.withColumns(component_scores).withColumn(
        scores.HEALTH, scores.health(weights)
    )
