WITH compared AS (
    SELECT year, op_carrier, on_time_arr,
           (
               SELECT avg(peer.on_time_arr) * 100
               FROM typed_flights AS peer
               WHERE peer.origin = own.origin AND peer.dest = own.dest AND peer.year = own.year
                 AND peer.month = own.month AND peer.op_carrier <> own.op_carrier
           ) AS peer_pct
    FROM typed_flights AS own
    WHERE COLUMNS(['flight_date', 'op_carrier', 'origin', 'dest']) IS NOT NULL
)
SELECT year, op_carrier,
       count(*) AS flights,
       count(peer_pct) AS contested_flights,
       avg(on_time_arr) FILTER (peer_pct IS NOT NULL) * 100 AS own_on_time_pct,
       avg(peer_pct) AS peer_on_time_pct
FROM compared
GROUP BY ALL
