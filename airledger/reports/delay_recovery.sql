SELECT op_carrier,
       CASE WHEN air_time < 90 THEN 'short' WHEN air_time < 180 THEN 'medium' WHEN air_time >= 180 THEN 'long'
            ELSE 'unknown' END AS haul,
       count(*) AS flights,
       count(*) FILTER (dep_delay > 15) AS late_departures,
       count(*) FILTER (dep_delay > 15 AND arr_delay <= 15) AS recovered,
       count(*) FILTER (dep_delay <= 15 AND arr_delay > 15) AS lost_en_route,
       avg(dep_delay - arr_delay) FILTER (dep_delay > 15) AS avg_minutes_gained
FROM typed_flights
WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY ALL
