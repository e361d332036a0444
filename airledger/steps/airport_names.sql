SELECT route_summary.*,
       nullif(origins.airport_name, '') AS origin_airport_name,
       nullif(dests.airport_name, '') AS dest_airport_name
FROM route_summary
LEFT JOIN origin_airports AS origins ON origins.code = origin
LEFT JOIN dest_airports AS dests ON dests.code = dest
