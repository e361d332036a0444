WITH moves AS (
    SELECT year, month, op_carrier, unnest([origin, dest]) AS airport, unnest([true, false]) AS leaves
    FROM typed_flights
)
SELECT year, month, op_carrier, airport,
       count(*) FILTER (leaves) AS departures,
       count(*) FILTER (NOT leaves) AS arrivals,
       100 * (departures - arrivals) / greatest(departures, arrivals) AS imbalance_pct
FROM moves
WHERE COLUMNS(['year', 'op_carrier', 'airport']) IS NOT NULL
GROUP BY year, month, op_carrier, airport
HAVING abs(departures - arrivals) >= 5 AND abs(departures - arrivals) * 5 >= greatest(departures, arrivals)
