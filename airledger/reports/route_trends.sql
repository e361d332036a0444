WITH months AS (
    SELECT origin, dest, year, month, count(*) AS flights, avg(on_time_arr) * 100 AS on_time_pct
    FROM typed_flights
    WHERE COLUMNS(['year', 'origin', 'dest']) IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
       month_ago.flights AS prev_month_flights, month_ago.on_time_pct AS prev_month_on_time_pct,
       year_ago.flights AS prev_year_flights, year_ago.on_time_pct AS prev_year_on_time_pct,
       (
           SELECT weighted_avg(on_time_pct, flights)
           FROM months
           WHERE origin = now.origin AND dest = now.dest AND year = now.year AND month <= now.month
       ) AS ytd_on_time_pct
FROM months AS now
LEFT JOIN months AS month_ago ON month_ago.origin = now.origin AND month_ago.dest = now.dest
      AND month_ago.year * 12 + month_ago.month + 1 = now.year * 12 + now.month
LEFT JOIN months AS year_ago ON year_ago.origin = now.origin AND year_ago.dest = now.dest
      AND year_ago.year + 1 = now.year AND year_ago.month = now.month
