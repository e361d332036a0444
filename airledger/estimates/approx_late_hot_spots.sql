SELECT op_carrier, origin, dest, count(*) AS late_flights, (sum(count(*)) OVER ())::BIGINT AS all_late_flights
FROM typed_flights
WHERE arr_delay > 15 AND COLUMNS(['op_carrier', 'origin', 'dest']) IS NOT NULL
GROUP BY op_carrier, origin, dest
QUALIFY late_flights * 1000 > all_late_flights
