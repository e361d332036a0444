SELECT summary.*,
       nullif(origins.airport_name, '') AS origin_airport_name,
       nullif(dests.airport_name, '') AS dest_airport_name,
       nullif(carriers.airline_name, '') AS carrier_full_name
FROM route_summary AS summary
LEFT JOIN origin_airports AS origins ON origins.code = summary.origin
LEFT JOIN dest_airports AS dests ON dests.code = summary.dest
LEFT JOIN carriers ON carriers.code = summary.op_carrier
