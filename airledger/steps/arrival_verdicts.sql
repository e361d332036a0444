SELECT file_id, fl_num, op_carrier, origin, dest, arr_delay, on_time_arr
FROM typed_flights
