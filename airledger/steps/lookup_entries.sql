SELECT 'origin' AS lookup, nullif(code, '') AS code, nullif(airport_name, '') AS name,
       (SELECT count(*) FROM raw_flights WHERE origin = code) AS flights
FROM origin_airports
UNION ALL
SELECT 'dest', nullif(code, ''), nullif(airport_name, ''), (SELECT count(*) FROM raw_flights WHERE dest = code)
FROM dest_airports
UNION ALL
SELECT 'carrier', nullif(code, ''), nullif(airline_name, ''), (SELECT count(*) FROM raw_flights WHERE op_carrier = code)
FROM carriers
