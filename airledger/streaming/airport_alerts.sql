SELECT origin, flight_date - days_before::INT AS window_start,
       count(*) AS flights, avg(on_time_dep) * 100 AS on_time_dep_pct
FROM (SELECT *, unnest(range(7)) AS days_before FROM typed_flights)
WHERE origin IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5 AND sum(on_time_dep) * 10 < count(*) * 7
