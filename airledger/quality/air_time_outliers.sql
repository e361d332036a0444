WITH centred AS (
    SELECT file_id, flight_date, op_carrier, fl_num, origin, dest, air_time,
           median(air_time) OVER (PARTITION BY origin, dest) AS route_median
    FROM typed_flights
    WHERE COLUMNS(['origin', 'dest', 'air_time']) IS NOT NULL
)
SELECT *, median(abs(air_time - route_median)) OVER (PARTITION BY origin, dest) AS route_mad
FROM centred
QUALIFY abs(air_time - route_median) > greatest(30, 5 * route_mad)
