SELECT flight_date, op_carrier, fl_num, origin, dest,
       count(*) AS rows_received,
       count(DISTINCT file_id) AS files,
       count(DISTINCT [dep_delay, arr_delay, taxi_out, taxi_in, air_time, o_prcp, o_wspd, d_prcp, d_wspd]) AS versions,
       count(DISTINCT on_time_arr) = 2 AS verdict_differs
FROM typed_flights
WHERE COLUMNS(['flight_date', 'op_carrier', 'fl_num', 'origin', 'dest']) IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
