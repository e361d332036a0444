WITH files AS (
    SELECT file_id, min(landed_at) AS landed_at, count(*) AS records,
           list_sort(list([fl_date, op_carrier, fl_num, origin, dest, dep_delay, arr_delay,
                           taxi_out, taxi_in, air_time, o_prcp, o_wspd, d_prcp, d_wspd])) AS content
    FROM raw_flights
    GROUP BY file_id
)
SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id, records
FROM files
QUALIFY file_id <> original_file_id
