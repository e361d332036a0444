WITH disrupted AS (
    SELECT origin, flight_date,
           flight_date - (row_number() OVER (PARTITION BY origin ORDER BY flight_date))::INT AS spell
    FROM typed_flights
    WHERE origin IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY origin, flight_date
    HAVING avg(on_time_dep) < 0.5
)
SELECT origin, min(flight_date) AS first_day, max(flight_date) AS last_day,
       count(DISTINCT flight_date)::INT AS spell_days,
       count(*) AS flights,
       avg(on_time_dep) * 100 AS on_time_dep_pct,
       avg(o_prcp) AS avg_o_prcp, avg(o_wspd) AS avg_o_wspd
FROM typed_flights JOIN disrupted USING (origin, flight_date)
GROUP BY origin, spell
HAVING spell_days >= 2
