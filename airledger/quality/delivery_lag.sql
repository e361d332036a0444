WITH lags AS (
    SELECT op_carrier, date_trunc('month', landed_at)::DATE AS landing_month,
           (landed_at::DATE - flight_date)::INT AS days, year, month
    FROM typed_flights
    WHERE flight_date IS NOT NULL
)
SELECT op_carrier, landing_month,
       count(*) AS flights,
       list_sort(list(days))[(count(*) * 50 + 99) // 100] AS p50_lag_days,
       list_sort(list(days))[(count(*) * 99 + 99) // 100] AS p99_lag_days,
       max(days) AS max_lag_days,
       count(*) FILTER (days > 30) AS over_30_days,
       count(DISTINCT (year, month)) AS months_touched
FROM lags
GROUP BY op_carrier, landing_month
