"""Reports on the impact of weather on delays and taxi times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr, inline, lit, struct, when

from airledger.columns import WEATHER_COLUMNS
from airledger.functions.punctuality import on_time_pct, row_count
from airledger.operators.cleaning import drop_nulls
from airledger.operators.sides import explode_airport_sides

# Inclusive band thresholds: upper bound for light precipitation (mm), lower bounds for windy and storm (km/h).
LIGHT_RAIN_MM = 2.5
WINDY_KMH = 20
STORM_KMH = 40

AFFECTED_MEASURES = ("dep_delay", "arr_delay", "taxi_out", "taxi_in")


def compute_band_impact(flights: DataFrame) -> DataFrame:
    """Aggregate each airport's punctuality and taxi time by precipitation and wind band."""
    rain, wind = col("prcp"), col("wspd")
    rain_band = (
        when(rain.isNull(), "unknown")
        .when(rain <= 0, "dry")
        .when(rain <= LIGHT_RAIN_MM, "light")
        .otherwise("heavy")
    )
    wind_band = (
        when(wind.isNull(), "unknown")
        .when(wind < WINDY_KMH, "calm")
        .when(wind < STORM_KMH, "windy")
        .otherwise("storm")
    )
    return (
        explode_airport_sides(flights, "prcp", "wspd", "delay", "on_time", "taxi")
        .groupBy(
            "side",
            "airport",
            rain_band.alias("rain_band"),
            wind_band.alias("wind_band"),
        )
        .agg(
            row_count().alias("flights"),
            on_time_pct("on_time").alias("on_time_pct"),
            avg("delay").alias("avg_delay"),
            avg("taxi").alias("avg_taxi"),
        )
    )


def compute_correlations(flights: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each weather reading with each affected measure, per carrier.

    Only the weather readings are unpivoted; the measures remain columns. This keeps the aggregation
    narrow enough for Spark code generation without exploding each flight into 16 rows.
    """
    readings = drop_nulls(flights, "op_carrier").unpivot(
        ["op_carrier", *AFFECTED_MEASURES],
        WEATHER_COLUMNS,
        "weather_measure",
        "reading",
    )
    return (
        readings.groupBy("op_carrier", "weather_measure")
        .agg(array(*map(_correlation_with, AFFECTED_MEASURES)).alias("results"))
        .select("op_carrier", "weather_measure", inline("results"))
    )


def _correlation_with(measure: str) -> Column:
    """Build a struct with the non-null pair count and Pearson correlation of ``reading`` and ``measure``.

    Constant inputs are detected with min/max, since their floating-point variance may not be exactly zero.
    """
    x = f"if({measure} IS NULL, NULL, reading)"
    y = f"if(reading IS NULL, NULL, {measure})"
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    pearson = (
        f"try_divide(covar_pop(reading, {measure}), stddev_pop({x}) * stddev_pop({y}))"
    )
    return struct(
        lit(measure).alias("flight_measure"),
        expr(f"count({x}) AS pairs"),
        expr(f"if({both_vary}, {pearson}, NULL) AS correlation"),
    )
