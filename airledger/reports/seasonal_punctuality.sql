WITH weeks AS (
    SELECT origin, month, count(*) AS flights,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 1) AS mon_pct,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 2) AS tue_pct,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 3) AS wed_pct,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 4) AS thu_pct,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 5) AS fri_pct,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 6) AS sat_pct,
           100 * avg(on_time_dep) FILTER (isodow(flight_date) = 7) AS sun_pct,
           [mon_pct, tue_pct, wed_pct, thu_pct, fri_pct, sat_pct, sun_pct] AS percents
    FROM typed_flights
    WHERE origin IS NOT NULL AND month IS NOT NULL
    GROUP BY origin, month
)
SELECT * EXCLUDE (percents), list_position(percents, list_max(percents)) AS best_weekday
FROM weeks
