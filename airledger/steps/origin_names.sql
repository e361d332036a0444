SELECT route_summary.*, nullif(airport_name, '') AS origin_airport_name
FROM route_summary LEFT JOIN origin_airports ON code = origin
