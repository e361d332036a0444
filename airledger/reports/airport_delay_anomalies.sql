WITH days AS (
    SELECT origin, flight_date, count(*) AS flights, avg(dep_delay) AS avg_dep_delay
    FROM typed_flights
    WHERE COLUMNS(['flight_date', 'origin', 'dep_delay']) IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       count(*)::INT AS baseline_days,
       avg(earlier.avg_dep_delay) AS baseline_mean,
       stddev_samp(earlier.avg_dep_delay) AS baseline_sd
FROM days AS today
JOIN days AS earlier ON earlier.origin = today.origin AND today.flight_date - earlier.flight_date BETWEEN 1 AND 28
GROUP BY today.origin, today.flight_date, today.flights, today.avg_dep_delay
HAVING baseline_days >= 7 AND today.avg_dep_delay > baseline_mean + 3 * baseline_sd + 1e-6
