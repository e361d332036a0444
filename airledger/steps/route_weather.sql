SELECT op_carrier, dest, origin, year, month, avg_o_prcp, avg_o_wspd, avg_d_prcp, avg_d_wspd
FROM route_summary
