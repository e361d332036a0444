-- The scored summary, each group once and without names.
SELECT DISTINCT * EXCLUDE (origin_airport_name, dest_airport_name, carrier_full_name)
FROM airline_table
