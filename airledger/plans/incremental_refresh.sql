WITH added AS (
    SELECT (op_carrier, dest, origin, year, month) AS grain,
           count(*) FILTER (landed_at >= TIMESTAMP '2024-10-01') AS added_flights
    FROM typed_flights
    GROUP BY ALL
)
SELECT airline.*, added_flights
FROM airline_table AS airline
JOIN added ON grain IS NOT DISTINCT FROM (op_carrier, dest, origin, year, month)
