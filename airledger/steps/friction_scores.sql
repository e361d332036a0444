SELECT op_carrier, dest, origin, year, month,
       avg_dep_delay, avg_arr_delay, avg_taxi_out, avg_taxi_in, journey_friction_index
FROM route_scores
