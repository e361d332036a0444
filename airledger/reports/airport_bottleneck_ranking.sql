WITH sides AS (
    SELECT year, origin AS airport, 1 AS leaves, taxi_out, air_time FROM typed_flights
    UNION ALL BY NAME
    SELECT year, dest AS airport, 1 AS lands, taxi_in, air_time FROM typed_flights
), scored AS (
    SELECT year, airport, count(leaves) AS departures, count(lands) AS arrivals,
           avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in, avg(air_time) AS avg_air_time,
           (coalesce(avg_taxi_out, 0) + coalesce(avg_taxi_in, 0)) / nullif(coalesce(avg_air_time, 1), 0)
               AS bottleneck_score
    FROM sides
    WHERE year IS NOT NULL AND airport IS NOT NULL
    GROUP BY year, airport
)
SELECT *,
       CASE WHEN bottleneck_score IS NOT NULL THEN (
           SELECT 1 + count(*)::INT
           FROM scored AS other
           WHERE other.year = own.year AND other.bottleneck_score > own.bottleneck_score + 1e-9
       ) END AS bottleneck_rank
FROM scored AS own
