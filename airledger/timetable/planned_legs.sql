-- The planned legs, with empty text as null and times in UTC.
SELECT * REPLACE (
    nullif(op_carrier, '') AS op_carrier, nullif(fl_num, '') AS fl_num, nullif(origin, '') AS origin,
    nullif(dest, '') AS dest, make_timestamp(epoch_us(sched_dep)) AS sched_dep,
    make_timestamp(epoch_us(sched_arr)) AS sched_arr
)
FROM flight_legs
