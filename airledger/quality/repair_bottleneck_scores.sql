WITH usual AS (
    SELECT origin, dest, avg(air_time) AS minutes FROM typed_flights WHERE air_time > 0 GROUP BY ALL
)
SELECT op_carrier, summary.dest, summary.origin, year, month, total_flights,
       coalesce(there.minutes, back.minutes) AS usual_air_time,
       CASE WHEN there.minutes IS NOT NULL THEN 'route' WHEN back.minutes IS NOT NULL THEN 'reverse' ELSE 'none' END
           AS basis,
       (coalesce(avg_taxi_out, 0) + coalesce(avg_taxi_in, 0)) / usual_air_time AS repaired_bottleneck
FROM route_summary AS summary
LEFT JOIN usual AS there ON there.origin = summary.origin AND there.dest = summary.dest
LEFT JOIN usual AS back ON back.origin = summary.dest AND back.dest = summary.origin
WHERE coalesce(avg_air_time, 0) <= 0
