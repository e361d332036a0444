SELECT file_id, flight_date, op_carrier, fl_num, origin, dest, dep_delay, arr_delay, on_time_dep, on_time_arr,
       nullif(origins.airport_name, '') AS origin_airport_name,
       nullif(dests.airport_name, '') AS dest_airport_name,
       nullif(carriers.airline_name, '') AS carrier_full_name
FROM typed_flights
LEFT JOIN origin_airports AS origins ON origins.code = origin
LEFT JOIN dest_airports AS dests ON dests.code = dest
LEFT JOIN carriers ON carriers.code = op_carrier
