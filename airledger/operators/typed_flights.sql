-- The flights with dates and numbers read by strict patterns, and their on-time flags.
SELECT *,
       fl_date::DATE AS flight_date,
       year(fl_date)::INT AS year,
       month(fl_date)::INT AS month,
       coalesce(dep_delay <= 15, false)::INT AS on_time_dep,
       coalesce(arr_delay <= 15, false)::INT AS on_time_arr
FROM (
    SELECT file_id,
           make_timestamp(epoch_us(landed_at)) AS landed_at,
           CASE WHEN regexp_full_match(fl_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                THEN try_cast(trim(fl_date) AS TIMESTAMP) END AS fl_date,
           op_carrier, fl_num, origin, dest,
           try_cast(regexp_extract(
               COLUMNS('delay|taxi|air_time|prcp|wspd'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
           ) AS DOUBLE)
    FROM raw_flights
)
