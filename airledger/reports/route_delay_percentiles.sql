WITH sorted AS (
    SELECT origin, dest, op_carrier, count(*) AS measured_flights, list_sort(list(arr_delay)) AS delays
    FROM typed_flights
    WHERE arr_delay IS NOT NULL
    GROUP BY origin, dest, op_carrier
), placed AS (
    SELECT *,
           delays[(measured_flights * 50 + 99) // 100] AS p50_delay,
           delays[(measured_flights * 90 + 99) // 100] AS p90_delay,
           delays[(measured_flights * 99 + 99) // 100] AS p99_delay
    FROM sorted
)
SELECT * EXCLUDE (delays), list_avg(list_filter(delays, lambda delay: delay >= p90_delay)) AS tail_avg_delay
FROM placed
