SELECT year, month, op_carrier,
       count(*) FILTER (reported) AS first_flights,
       count(*) AS final_flights,
       avg(on_time_arr) FILTER (reported) * 100 AS first_on_time_pct,
       avg(on_time_arr) * 100 AS final_on_time_pct,
       count(DISTINCT file_id) FILTER (NOT reported) AS late_files
FROM (
    SELECT *, landed_at < make_date(year, month, 6) + INTERVAL 1 MONTH AS reported
    FROM typed_flights
    WHERE flight_date IS NOT NULL
)
GROUP BY ALL
