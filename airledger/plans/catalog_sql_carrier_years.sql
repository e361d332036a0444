SELECT year, op_carrier,
       count(*) AS route_months,
       sum(total_flights)::BIGINT AS flights,
       weighted_avg(operational_health_score, total_flights) AS avg_health
FROM route_scores
GROUP BY year, op_carrier
