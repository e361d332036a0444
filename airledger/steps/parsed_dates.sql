SELECT file_id, fl_num, op_carrier, origin, dest, date_text,
       CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            THEN try_cast(trim(date_text) AS TIMESTAMP) END AS fl_date
FROM (
    SELECT file_id, nullif(COLUMNS(['fl_num', 'op_carrier', 'origin', 'dest']), ''), fl_date AS date_text
    FROM flights
)
