SELECT DISTINCT * EXCLUDE (file_id, landed_at)
FROM raw_flights
