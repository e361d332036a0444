SELECT file_id, make_timestamp(epoch_us(landed_at)) AS landed_at, flight_rows
FROM (SELECT file_id, landed_at, count(*) AS flight_rows FROM flights GROUP BY ALL) AS deliveries
WHERE NOT EXISTS (
    FROM upload_events
    WHERE file_id = deliveries.file_id AND abs(epoch_us(event_time) - epoch_us(deliveries.landed_at)) <= 15 * 60e6
)
