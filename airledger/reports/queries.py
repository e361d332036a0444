"""Entry points that run each report against a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.reports import airports, carriers, cube, routes, weather
from airledger.sources.tables import read_flights


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five scores and the health rank per carrier and month."""
    return carriers.build_monthly_scorecard(read_flights(spark, data_dir))


def health_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's month-over-month health change by component score."""
    return carriers.decompose_health_changes(read_flights(spark, data_dir))


def carrier_vs_route_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier with competitors that flew the same routes in the same months."""
    return carriers.compare_with_route_peers(read_flights(spark, data_dir))


def on_time_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier reliability and rank at each on-time threshold."""
    return carriers.sweep_on_time_thresholds(read_flights(spark, data_dir))


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completion rates, separating late flights from those with no recorded arrival."""
    return carriers.count_flight_outcomes(read_flights(spark, data_dir))


def delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each carrier recovers from a late departure, by flight length."""
    return carriers.compute_delay_recovery(read_flights(spark, data_dir))


def airport_bottleneck_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports within each year by the ratio of their own taxi time to air time."""
    return airports.rank_bottlenecks(read_flights(spark, data_dir))


def excess_taxi_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excess taxi-out minutes per airport and month."""
    return airports.compute_excess_taxi_time(read_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of days on which most of an airport's departures were late, with weather averages."""
    return airports.find_disruption_streaks(read_flights(spark, data_dir))


def airport_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an airport's mean departure delay is a high outlier against its trailing baseline."""
    return airports.find_delay_anomalies(read_flights(spark, data_dir))


def rolling_carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reliability per carrier and origin over a trailing 28-day window."""
    return airports.compute_rolling_reliability(read_flights(spark, data_dir))


def seasonal_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time departure rates by weekday, and the best weekday, per airport and calendar month."""
    return airports.compute_weekday_punctuality(read_flights(spark, data_dir))


def best_carrier_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reliable carrier and the runner-up per route and year."""
    return routes.find_best_carriers(read_flights(spark, data_dir))


def worst_routes_by_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten route-carrier combinations with the lowest health scores in each month."""
    return routes.find_worst_by_health(read_flights(spark, data_dir))


def route_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly volume and punctuality with prior periods."""
    return routes.compute_trends(read_flights(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay percentiles per route and carrier, exposing the long tail that monthly means hide."""
    return routes.compute_delay_percentiles(read_flights(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's yearly market concentration and leading carrier."""
    return routes.compute_market_concentration(read_flights(spark, data_dir))


def route_service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous service periods and the gaps between them, per carrier and route."""
    return routes.find_service_spans(read_flights(spark, data_dir))


def weather_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's punctuality and taxi time by precipitation and wind band."""
    return weather.compute_band_impact(read_flights(spark, data_dir))


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each weather reading with each delay and taxi time, per carrier."""
    return weather.compute_correlations(read_flights(spark, data_dir))


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punctuality metrics for every grouping set of year, month, carrier and origin."""
    return cube.build_punctuality_cube(read_flights(spark, data_dir))
