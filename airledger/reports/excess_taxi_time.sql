WITH taxied AS (
    SELECT origin, op_carrier, year, month, taxi_out
    FROM typed_flights
    WHERE year IS NOT NULL AND origin IS NOT NULL AND taxi_out > 0
), norms AS (
    SELECT (origin, op_carrier, year) AS grain, list_sort(list(taxi_out))[(count(*) + 9) // 10] AS unimpeded
    FROM taxied
    GROUP BY origin, op_carrier, year
)
SELECT origin, year, month,
       count(*) AS flights,
       sum(taxi_out) AS taxi_minutes,
       sum(greatest(taxi_out - unimpeded, 0)) AS excess_minutes,
       count(*) FILTER (taxi_out - unimpeded > 15) AS long_waits
FROM taxied JOIN norms ON grain IS NOT DISTINCT FROM (origin, op_carrier, year)
GROUP BY ALL
