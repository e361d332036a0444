SELECT op_carrier, dest, origin, year, month,
       coalesce(COLUMNS('avg_.*delay|avg_taxi'), 0),
       coalesce(avg_air_time, 1) AS avg_air_time,
       coalesce(COLUMNS('prcp|wspd'), 0)
FROM route_summary
