WITH swept AS (
    SELECT year, op_carrier, threshold,
           count(*) AS flights,
           100 * count(*) FILTER (dep_delay <= threshold) / count(*) AS on_time_dep_pct,
           100 * count(*) FILTER (arr_delay <= threshold) / count(*) AS on_time_arr_pct,
           0.6e0 * on_time_arr_pct + 0.4e0 * on_time_dep_pct AS reliability
    FROM (SELECT *, unnest([0, 5, 15, 30, 60, 180]) AS threshold FROM typed_flights)
    WHERE year IS NOT NULL AND op_carrier IS NOT NULL
    GROUP BY year, op_carrier, threshold
)
SELECT *,
       (
           SELECT 1 + count(*)::INT
           FROM swept AS other
           WHERE other.year = own.year AND other.threshold = own.threshold
             AND other.reliability > own.reliability + 1e-9
       ) AS reliability_rank
FROM swept AS own
