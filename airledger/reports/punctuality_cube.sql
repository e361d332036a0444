SELECT grouping(year, month, op_carrier, origin)::INT AS rolled_up, year, month, op_carrier, origin,
       count(*) AS total_flights,
       avg(on_time_dep) * 100 AS on_time_dep_pct, avg(on_time_arr) * 100 AS on_time_arr_pct,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM typed_flights
GROUP BY CUBE (year, month, op_carrier, origin)
HAVING count(*) > 0
