"""Factor definitions shared by the flight-level models."""

from airledger.columns import CODE_COLUMNS
from airledger.models.additive import Factor


def binned_factor(measure: str, low: float, high: float, num_bins: int) -> Factor:
    """Build a factor that bins a continuous measure so that its effect can be nonlinear.

    There are ``num_bins`` bins between ``low`` and ``high``, plus an underflow and an overflow bin.
    Bins are narrowest near zero, where the data is dense and even light rain has an effect.
    """
    bin_expr = (
        f"int(width_bucket(cbrt({measure}), cbrt({low}), cbrt({high}), {num_bins}))"
    )
    return Factor(measure, bin_expr, half_trust=10, bands=num_bins + 2)


ORIGIN_WEATHER_FACTORS = (
    binned_factor("o_prcp", 0.1, 15, 6),
    binned_factor("o_wspd", 15, 55, 5),
)
DEST_WEATHER_FACTORS = (
    binned_factor("d_prcp", 0.1, 15, 6),
    binned_factor("d_wspd", 15, 55, 5),
)
CALENDAR_FACTORS = (
    Factor("month", "month(flight_date) - 1", half_trust=200, bands=12),
    Factor("weekday", "weekday(flight_date)", half_trust=200, bands=7),
)
NETWORK_FACTORS = tuple(Factor(code, code, half_trust=200) for code in CODE_COLUMNS)
