WITH months AS (
    SELECT op_carrier, origin, dest, make_date(year, month, 1) AS month_start, count(*) AS flown,
           year * 12 + month - row_number() OVER (PARTITION BY op_carrier, origin, dest ORDER BY year, month) AS span
    FROM typed_flights
    WHERE COLUMNS(['year', 'op_carrier', 'origin', 'dest']) IS NOT NULL
    GROUP BY op_carrier, origin, dest, year, month
), spans AS (
    SELECT op_carrier, origin, dest, min(month_start) AS first_month, max(month_start) AS last_month,
           count(*)::INT AS span_months, sum(flown)::BIGINT AS flights
    FROM months
    GROUP BY op_carrier, origin, dest, span
)
SELECT *, (date_diff('month', lag(last_month) OVER history, first_month) - 1)::INT AS pause_months
FROM spans
WINDOW history AS (PARTITION BY op_carrier, origin, dest ORDER BY first_month)
