WITH contenders AS (
    SELECT year, origin, dest, op_carrier, count(*) AS flown,
           sum(60 * on_time_arr + 40 * on_time_dep) / count(*) AS reliability
    FROM typed_flights
    WHERE COLUMNS(['year', 'op_carrier', 'origin', 'dest']) IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT year, origin, dest, op_carrier AS best_carrier, flown AS best_flights, reliability AS best_reliability,
       lead(op_carrier) OVER ranking AS runner_up, lead(reliability) OVER ranking AS runner_up_reliability
FROM contenders
WINDOW ranking AS (PARTITION BY year, origin, dest ORDER BY reliability DESC, flown DESC, op_carrier)
QUALIFY row_number() OVER ranking = 1
