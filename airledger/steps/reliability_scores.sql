SELECT op_carrier, dest, origin, year, month, on_time_dep_pct, on_time_arr_pct, airline_reliability_score
FROM route_scores
