WITH services AS (
    SELECT op_carrier, origin, dest, count(*) AS flown, sum(on_time_arr) AS on_time
    FROM typed_flights
    WHERE op_carrier IS NOT NULL AND origin <> dest
    GROUP BY ALL
    HAVING count(*) >= 5
), connections AS (
    SELECT inbound.origin, outbound.dest, inbound.dest AS via, inbound.op_carrier,
           (inbound.on_time * outbound.on_time) / (inbound.flown * outbound.flown) AS product
    FROM services AS inbound
    JOIN services AS outbound ON outbound.op_carrier = inbound.op_carrier AND outbound.origin = inbound.dest
    WHERE inbound.origin <> outbound.dest
)
SELECT origin, dest, count(*) OVER pair AS option_count, via, op_carrier, 100 * product AS both_on_time_pct
FROM connections ANTI JOIN services USING (origin, dest)
WINDOW pair AS (PARTITION BY origin, dest)
QUALIFY row_number() OVER (pair ORDER BY product DESC, via, op_carrier) = 1
