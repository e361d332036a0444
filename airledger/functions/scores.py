"""Expressions that compute the five scores from summary columns. Scores are not clamped."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

from airledger.columns import WEATHER_COLUMNS
from airledger.rules import STANDARD_WEIGHTS, Weights

# Score column names in the published tables.
FRICTION = "journey_friction_index"
BOTTLENECK = "airport_bottleneck_score"
RELIABILITY = "airline_reliability_score"
DISRUPTION = "weather_disruption_index"
HEALTH = "operational_health_score"
SCORES = (FRICTION, BOTTLENECK, RELIABILITY, DISRUPTION, HEALTH)


def scored_mean(measure: str) -> Column:
    """Return a measure's mean, filling nulls with a neutral value: 1 for ``air_time`` (a divisor), otherwise 0."""
    return coalesce(f"avg_{measure}", lit(1.0 if measure == "air_time" else 0.0))


def sum_of_means(*measures: str) -> Column:
    """Sum the means of the given measures."""
    return reduce(operator.add, map(scored_mean, measures))


def friction() -> Column:
    """Return the minutes per flight lost to delays and taxiing. Can be negative for very early flights."""
    return sum_of_means("dep_delay", "arr_delay", "taxi_out", "taxi_in")


def bottleneck() -> Column:
    """Return the ratio of mean taxi time to mean air time, or null if the mean air time is zero."""
    return try_divide(sum_of_means("taxi_out", "taxi_in"), scored_mean("air_time"))


def reliability(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return the weighted sum of the on-time arrival and departure percentages, from 0 to 100."""
    return weights.arrival * col("on_time_arr_pct") + weights.departure * col(
        "on_time_dep_pct"
    )


def weather_disruption() -> Column:
    """Sum the mean precipitation and wind speed at the origin and destination."""
    return sum_of_means(*WEATHER_COLUMNS)


def health_coefficients(weights: Weights = STANDARD_WEIGHTS) -> dict[str, float]:
    """Return each component score's coefficient in the health score."""
    return {
        FRICTION: -1.0,
        BOTTLENECK: -weights.bottleneck,
        DISRUPTION: -weights.weather,
        RELIABILITY: 1.0,
    }


def health(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Compute the overall health score from the other four score columns. Null if the bottleneck score is null."""
    weighted_scores = (
        coefficient * col(score)
        for score, coefficient in health_coefficients(weights).items()
    )
    return sum(weighted_scores, lit(weights.base_health))
