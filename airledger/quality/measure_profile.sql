WITH parsed AS (
    SELECT op_carrier, measure, text,
           CASE WHEN regexp_full_match(fl_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                THEN try_cast(trim(fl_date) AS TIMESTAMP) END AS flown,
           try_cast(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number
    FROM raw_flights UNPIVOT INCLUDE NULLS (
        text FOR measure IN (dep_delay, arr_delay, taxi_out, taxi_in, air_time, o_prcp, o_wspd, d_prcp, d_wspd)
    )
)
SELECT year(flown)::INT AS year, month(flown)::INT AS month, op_carrier, measure,
       count(*) - count(text) AS missing_values,
       count(number) AS number_values,
       count(text) - count(number) AS junk_values,
       count(DISTINCT number) AS distinct_numbers,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS avg_value
FROM parsed
GROUP BY ALL
