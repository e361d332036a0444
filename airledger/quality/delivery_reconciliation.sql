WITH ids AS (
    SELECT file_id FROM flights UNION SELECT file_id FROM flight_files UNION SELECT file_id FROM upload_events
), facts AS (
    SELECT file_id,
           (SELECT count(*) FROM flights WHERE file_id = ids.file_id) AS flight_rows,
           file_id IN (SELECT file_id FROM flight_files) AS in_flight_files,
           (SELECT count(DISTINCT event_id) FROM upload_events WHERE file_id = ids.file_id) AS notices,
           (SELECT make_timestamp(min(epoch_us(event_time))) FROM upload_events WHERE file_id = ids.file_id)
               AS first_notice_at
    FROM ids
    WHERE file_id IS NOT NULL
)
SELECT *,
       CASE WHEN notices = 0 THEN 'unannounced'
            WHEN flight_rows = 0 AND NOT in_flight_files THEN 'no_data'
            WHEN notices >= 2 THEN 'rewritten'
            ELSE 'ok' END AS status
FROM facts
