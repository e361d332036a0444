WITH readings AS (
    SELECT flight_date,
           unnest([origin, origin, dest, dest]) AS airport,
           unnest(['prcp', 'wspd', 'prcp', 'wspd']) AS reading,
           unnest([o_prcp, o_wspd, d_prcp, d_wspd]) AS value
    FROM typed_flights
), incomplete AS (
    SELECT airport, flight_date, reading, count(*) - count(value) AS missing_values, avg(value) AS same_day
    FROM readings
    WHERE airport IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY airport, flight_date, reading
    HAVING missing_values > 0
)
SELECT airport, incomplete.flight_date, reading, missing_values,
       coalesce(same_day, avg(value)) AS substitute,
       CASE WHEN same_day IS NOT NULL THEN 'day' WHEN count(value) > 0 THEN 'nearby' ELSE 'none' END AS basis
FROM incomplete JOIN readings USING (airport, reading)
WHERE abs(readings.flight_date - incomplete.flight_date) <= 3
GROUP BY airport, incomplete.flight_date, reading, missing_values, same_day
