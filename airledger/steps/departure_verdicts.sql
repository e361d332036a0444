SELECT file_id, fl_num, op_carrier, origin, dest, dep_delay, on_time_dep
FROM typed_flights
