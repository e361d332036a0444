SELECT year, month,
       (row_number() OVER (
           PARTITION BY year, month ORDER BY round(operational_health_score, 9), origin, dest, op_carrier
       ))::INT AS place,
       origin, dest, op_carrier, total_flights, operational_health_score AS health
FROM route_scores
WHERE avg_air_time > 0 AND COLUMNS(['year', 'op_carrier', 'origin', 'dest']) IS NOT NULL
QUALIFY place <= 10
