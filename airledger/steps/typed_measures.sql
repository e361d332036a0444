SELECT file_id, fl_num, op_carrier, origin, dest,
       dep_delay, arr_delay, taxi_out, taxi_in, air_time, o_prcp, o_wspd, d_prcp, d_wspd
FROM typed_flights
