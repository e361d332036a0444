WITH notices AS (
    SELECT DISTINCT event_id, make_timestamp(epoch_us(event_time)) AS issued, object_key, object_size,
           regexp_extract(object_key, '(?s)^.*/') AS folder
    FROM upload_events
    WHERE object_key LIKE 'raw/%' AND object_key LIKE '%.csv'
), paused AS (
    SELECT *, issued > lag(issued) OVER (PARTITION BY folder ORDER BY issued) + INTERVAL 15 MINUTES AS after_pause
    FROM notices
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY folder ORDER BY issued) AS burst FROM paused
)
SELECT folder, min(issued) AS burst_start, max(issued) AS burst_end,
       count(*) AS notices, count(DISTINCT object_key) AS objects, sum(object_size)::BIGINT AS total_bytes
FROM numbered
GROUP BY folder, burst
