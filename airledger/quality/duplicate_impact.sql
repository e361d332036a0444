WITH judged AS (
    SELECT year, month, op_carrier, 60 * on_time_arr + 40 * on_time_dep AS points,
           1 = row_number() OVER (
               PARTITION BY flight_date, op_carrier, fl_num, origin, dest
               ORDER BY landed_at DESC, file_id DESC, dep_delay DESC NULLS LAST, arr_delay DESC NULLS LAST
           ) AS is_current
    FROM typed_flights
    WHERE COLUMNS(['flight_date', 'op_carrier', 'fl_num', 'origin', 'dest']) IS NOT NULL
)
SELECT year, month, op_carrier,
       count(*) AS rows_received,
       count(*) FILTER (is_current) AS flights,
       avg(points) AS counted_reliability,
       avg(points) FILTER (is_current) AS corrected_reliability
FROM judged
GROUP BY ALL
