WITH shares AS (
    SELECT year, origin, dest, op_carrier, count(*) AS flown, sum(on_time_arr) AS on_time,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY year, origin, dest) AS share
    FROM typed_flights
    WHERE COLUMNS(['year', 'op_carrier', 'origin', 'dest']) IS NOT NULL
    GROUP BY year, origin, dest, op_carrier
)
SELECT year, origin, dest,
       sum(flown)::BIGINT AS flights,
       count(*) AS carrier_count,
       first(op_carrier ORDER BY flown DESC, op_carrier) AS leader,
       max(share) AS leader_share_pct,
       sum(share * share) AS concentration,
       100 * sum(on_time) / sum(flown) AS on_time_arr_pct
FROM shares
GROUP BY ALL
