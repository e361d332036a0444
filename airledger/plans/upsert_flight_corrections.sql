SELECT flight_date, op_carrier, fl_num, origin, dest, file_id,
       dep_delay, arr_delay, taxi_out, taxi_in, air_time, o_prcp, o_wspd, d_prcp, d_wspd,
       count(*) OVER flight AS rows_received
FROM typed_flights
WHERE COLUMNS(['flight_date', 'op_carrier', 'fl_num', 'origin', 'dest']) IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, op_carrier, fl_num, origin, dest)
QUALIFY 1 = row_number() OVER (
    flight ORDER BY landed_at DESC, file_id DESC,
    dep_delay DESC NULLS LAST, arr_delay DESC NULLS LAST, taxi_out DESC NULLS LAST, taxi_in DESC NULLS LAST,
    air_time DESC NULLS LAST, o_prcp DESC NULLS LAST, o_wspd DESC NULLS LAST, d_prcp DESC NULLS LAST,
    d_wspd DESC NULLS LAST
)
