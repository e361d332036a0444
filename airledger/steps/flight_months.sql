SELECT file_id, fl_num, op_carrier, origin, dest, flight_date, year, month
FROM typed_flights
