"""Business rules used to compute the published metrics."""

from dataclasses import dataclass

ON_TIME_MINUTES = 15


@dataclass(frozen=True)
class Weights:
    """Component weights for the reliability and health scores."""

    # Reliability: weights of the on-time arrival and departure rates.
    arrival: float = 0.6
    departure: float = 0.4
    # Health: base score and penalties per unit of bottleneck score and weather disruption.
    base_health: float = 100.0
    bottleneck: float = 10.0
    weather: float = 2.0


@dataclass(frozen=True)
class Rules:
    """Configuration for parsing and scoring raw flight records.

    Attributes:
        on_time_minutes: Maximum delay that still counts as on time.
        whole_minutes: Truncate delays before the on-time check, so that 15.9 counts as 15.
        date_format: Fallback Spark datetime pattern for non-ISO dates, such as ``M/d/yyyy``.
        weights: Component weights for the scores.
    """

    on_time_minutes: float = ON_TIME_MINUTES
    whole_minutes: bool = False
    date_format: str | None = None
    weights: Weights = Weights()


STANDARD_WEIGHTS = Weights()
STANDARD_RULES = Rules()
