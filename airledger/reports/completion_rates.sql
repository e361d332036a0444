SELECT year, month, op_carrier,
       count(*) AS flights,
       count(*) FILTER (arr_delay <= 15) AS on_time_flights,
       count(*) FILTER (arr_delay > 15) AS late_flights,
       count(dep_delay) FILTER (arr_delay IS NULL) AS departed_only,
       count(*) FILTER (coalesce(arr_delay, dep_delay) IS NULL) AS not_flown,
       100 * count(arr_delay) / count(*) AS completion_pct,
       100 * avg(on_time_arr) AS on_time_arr_pct,
       100 * avg(on_time_arr) FILTER (arr_delay IS NOT NULL) AS completed_on_time_pct
FROM typed_flights
GROUP BY ALL
