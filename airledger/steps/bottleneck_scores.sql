SELECT op_carrier, dest, origin, year, month, avg_taxi_out, avg_taxi_in, avg_air_time, airport_bottleneck_score
FROM route_scores
