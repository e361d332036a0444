WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fl_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                THEN try_cast(trim(fl_date) AS TIMESTAMP)::DATE END AS flight_date,
           [dep_delay, arr_delay, taxi_out, taxi_in, air_time, o_prcp, o_wspd, d_prcp, d_wspd] AS texts,
           list_transform(texts, lambda text: try_cast(
               regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
           )) AS numbers
    FROM raw_flights
)
SELECT file_id, fl_date, op_carrier, fl_num, origin, dest,
       concat_ws(',',
           CASE WHEN flight_date IS NULL THEN 'bad_date' END,
           CASE WHEN flight_date > make_timestamp(epoch_us(landed_at))::DATE THEN 'future_date' END,
           CASE WHEN op_carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 'missing_code' END,
           CASE WHEN origin = dest THEN 'same_airport' END,
           CASE WHEN list_count(texts) > list_count(numbers) THEN 'bad_number' END,
           CASE WHEN list_min(numbers[3:]) < 0 THEN 'negative_value' END,
           CASE WHEN numbers[5] = 0 THEN 'zero_air_time' END
       ) AS reasons
FROM parsed
WHERE reasons <> ''
