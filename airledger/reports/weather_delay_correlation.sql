WITH readings AS (
    SELECT *, unnest(['o_prcp', 'o_wspd', 'd_prcp', 'd_wspd']) AS weather_measure,
           unnest([o_prcp, o_wspd, d_prcp, d_wspd]) AS x
    FROM typed_flights
    WHERE op_carrier IS NOT NULL
), paired AS (
    SELECT *, unnest(['dep_delay', 'arr_delay', 'taxi_out', 'taxi_in']) AS flight_measure,
           unnest([dep_delay, arr_delay, taxi_out, taxi_in]) AS y
    FROM readings
)
SELECT op_carrier, weather_measure, flight_measure,
       count(x + y) AS pairs,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(x, y) END AS correlation
FROM paired
GROUP BY op_carrier, weather_measure, flight_measure
