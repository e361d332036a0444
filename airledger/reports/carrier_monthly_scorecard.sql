SELECT *,
       CASE WHEN operational_health_score IS NOT NULL THEN (
           SELECT 1 + count(*)::INT
           FROM carrier_month_scores AS other
           WHERE other.year IS NOT DISTINCT FROM own.year AND other.month IS NOT DISTINCT FROM own.month
             AND other.operational_health_score > own.operational_health_score + 1e-9
       ) END AS health_rank
FROM carrier_month_scores AS own
