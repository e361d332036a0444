WITH sides (side, airport, prcp, wspd, delay, taxi) AS (
    SELECT 'departure', origin, o_prcp, o_wspd, dep_delay, taxi_out FROM typed_flights
    UNION ALL
    SELECT 'arrival', dest, d_prcp, d_wspd, arr_delay, taxi_in FROM typed_flights
)
SELECT side, airport,
       CASE WHEN prcp <= 0 THEN 'dry' WHEN prcp <= 2.5 THEN 'light' WHEN prcp > 2.5 THEN 'heavy' ELSE 'unknown' END
           AS rain_band,
       CASE WHEN wspd < 20 THEN 'calm' WHEN wspd < 40 THEN 'windy' WHEN wspd >= 40 THEN 'storm' ELSE 'unknown' END
           AS wind_band,
       count(*) AS flights,
       100 * count(*) FILTER (delay <= 15) / count(*) AS on_time_pct,
       avg(delay) AS avg_delay, avg(taxi) AS avg_taxi
FROM sides
WHERE airport IS NOT NULL
GROUP BY ALL
