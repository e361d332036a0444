SELECT op_carrier, dest, origin, year, month, total_flights
FROM route_summary
