WITH editions AS (
    SELECT *, 'before' AS edition FROM typed_flights WHERE landed_at < TIMESTAMP '2024-10-01'
    UNION ALL
    SELECT *, 'after' FROM typed_flights
), scored AS (
    SELECT op_carrier, dest, origin, year, month, edition, count(*) AS total,
           coalesce(avg(taxi_out), 0) + coalesce(avg(taxi_in), 0) AS taxi,
           100 - coalesce(avg(dep_delay), 0) - coalesce(avg(arr_delay), 0) - taxi
               - 10 * taxi / nullif(coalesce(avg(air_time), 1), 0)
               - 2 * coalesce(list_sum([avg(o_prcp), avg(o_wspd), avg(d_prcp), avg(d_wspd)]), 0)
               + 60 * avg(on_time_arr) + 40 * avg(on_time_dep) AS health
    FROM editions
    GROUP BY op_carrier, dest, origin, year, month, edition
)
SELECT op_carrier, dest, origin, year, month,
       max(total) FILTER (edition = 'before') AS flights_before,
       max(total) FILTER (edition = 'after') AS flights_after,
       max(health) FILTER (edition = 'before') AS health_before,
       max(health) FILTER (edition = 'after') AS health_after,
       if(flights_before IS NULL, 'added', 'restated') AS change
FROM scored
GROUP BY op_carrier, dest, origin, year, month
HAVING flights_before IS DISTINCT FROM flights_after
