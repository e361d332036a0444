WITH chronic AS (
    SELECT op_carrier, fl_num, origin, dest, date_trunc('month', flight_date)::DATE AS month,
           count(DISTINCT flight_date) AS flown,
           count(DISTINCT flight_date) FILTER (arr_delay > 30 OR arr_delay IS NULL) AS late,
           sum(arr_delay) AS minutes, count(arr_delay) AS arrivals
    FROM planned_legs
    WHERE op_carrier || fl_num || origin || dest || flight_date IS NOT NULL
    GROUP BY ALL
    HAVING flown >= 10 AND 2 * late > flown
), runs AS (
    SELECT *, month - to_months(
        row_number() OVER (PARTITION BY op_carrier, fl_num, origin, dest ORDER BY month)::INT) AS run
    FROM chronic
)
SELECT op_carrier, fl_num, origin, dest, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS span_months, sum(flown)::BIGINT AS flight_days, sum(late)::BIGINT AS late_days,
       sum(minutes) / sum(arrivals) AS avg_arr_delay
FROM runs
GROUP BY op_carrier, fl_num, origin, dest, run
HAVING count(*) >= 3
