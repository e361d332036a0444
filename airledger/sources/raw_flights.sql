-- The landed flights, with empty text as null.
SELECT file_id, landed_at, nullif(COLUMNS(* EXCLUDE (file_id, landed_at)), '')
FROM flights
