SELECT DISTINCT op_carrier, origin, flight_date,
       count(*) OVER (PARTITION BY op_carrier, origin, flight_date) AS day_flights,
       count(*) OVER recent AS window_flights,
       60 * avg(on_time_arr) OVER recent + 40 * avg(on_time_dep) OVER recent AS reliability
FROM typed_flights
WHERE COLUMNS(['flight_date', 'op_carrier', 'origin']) IS NOT NULL
WINDOW recent AS (PARTITION BY op_carrier, origin ORDER BY flight_date RANGE INTERVAL 27 DAYS PRECEDING)
