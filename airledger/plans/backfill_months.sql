SELECT op_carrier, dest, origin, year, month,
       count(*) AS total_flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in, avg(air_time) AS avg_air_time,
       avg(on_time_dep) * 100 AS on_time_dep_pct, avg(on_time_arr) * 100 AS on_time_arr_pct,
       avg(o_prcp) AS avg_o_prcp, avg(o_wspd) AS avg_o_wspd, avg(d_prcp) AS avg_d_prcp, avg(d_wspd) AS avg_d_wspd
FROM typed_flights
WHERE landed_at < TIMESTAMP '2024-04-01' OR (year = 2024 AND month <= 3)
GROUP BY ALL
