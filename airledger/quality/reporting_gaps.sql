WITH days AS (
    SELECT op_carrier, flight_date, count(*) AS reported
    FROM typed_flights
    WHERE op_carrier IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT op_carrier, flight_date + 1 AS gap_start,
           lead(flight_date) OVER (PARTITION BY op_carrier ORDER BY flight_date) - 1 AS gap_end
    FROM days
)
SELECT *,
       (gap_end - gap_start + 1)::INT AS gap_days,
       (
           SELECT coalesce(sum(reported), 0)::BIGINT
           FROM days
           WHERE days.op_carrier <> gaps.op_carrier AND flight_date BETWEEN gap_start AND gap_end
       ) AS other_flights
FROM gaps
WHERE gap_start <= gap_end
