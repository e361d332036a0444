"""Impute missing weather readings, which the disruption index treats as perfect weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, unix_date

from airledger.functions.punctuality import row_count
from airledger.operators.cleaning import drop_nulls
from airledger.operators.sides import explode_airport_sides


def compute_imputed_readings(flights: DataFrame, radius_days: int = 3) -> DataFrame:
    """Compute an imputed value for each airport, day and reading with missing values.

    Uses the mean over the airport's other departures and arrivals that day (``basis`` is ``day``),
    falling back to the mean within ``radius_days`` on either side (``nearby``), and then to null.
    """
    daily_readings = (
        explode_airport_sides(
            drop_nulls(flights, "flight_date"), "flight_date", "prcp", "wspd"
        )
        .groupBy("airport", "flight_date")
        .agg(row_count(), count("prcp"), F.sum("prcp"), count("wspd"), F.sum("wspd"))
        .toDF(
            "airport",
            "flight_date",
            "flights",
            "prcp_count",
            "prcp_sum",
            "wspd_count",
            "wspd_sum",
        )
        .selectExpr(
            "airport",
            "flight_date",
            "flights",
            "stack(2, 'prcp', prcp_count, prcp_sum, 'wspd', wspd_count, wspd_sum) AS (reading, known, total)",
        )
    )
    date_window = Window.partitionBy("airport", "reading").orderBy(
        unix_date("flight_date")
    )
    centered_window = date_window.rangeBetween(-radius_days, radius_days)
    return (
        daily_readings.withColumn(
            "nearby",
            try_divide(
                F.sum("total").over(centered_window),
                F.sum("known").over(centered_window),
            ),
        )
        .filter("known < flights")
        .selectExpr(
            "airport",
            "flight_date",
            "reading",
            "flights - known AS missing_values",
            "coalesce(try_divide(total, known), nearby) AS substitute",
            "CASE WHEN known > 0 THEN 'day' WHEN nearby IS NOT NULL THEN 'nearby' ELSE 'none' END AS basis",
        )
    )
