WITH raw AS (
    SELECT year, month, op_carrier, sum(total_flights)::BIGINT AS raw_flights, count(*) AS route_groups
    FROM route_summary
    GROUP BY ALL
), published AS (
    SELECT (year, month, op_carrier) AS grain, count(*) AS published_rows,
           sum(total_flights)::BIGINT AS published_flights
    FROM customers_table
    GROUP BY ALL
)
SELECT raw.*, published_rows, published_flights, published_flights = raw_flights AS balanced
FROM raw JOIN published ON grain IS NOT DISTINCT FROM (year, month, op_carrier)
