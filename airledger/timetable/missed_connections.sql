WITH legs AS (
    SELECT *, sched_dep + to_minutes(dep_delay) AS left_at, sched_arr + to_minutes(arr_delay) AS arrived_at
    FROM planned_legs
    WHERE op_carrier IS NOT NULL AND sched_dep IS NOT NULL AND sched_arr IS NOT NULL AND origin <> dest
), planned AS (
    SELECT inbound.op_carrier, inbound.dest AS airport, onward.dest AS target, inbound.sched_arr AS due,
           inbound.arrived_at AS landed, onward.left_at < inbound.arrived_at + INTERVAL 30 MINUTE AS broken
    FROM legs AS inbound JOIN legs AS onward
      ON onward.op_carrier = inbound.op_carrier AND onward.origin = inbound.dest AND onward.dest <> inbound.origin
     AND onward.sched_dep BETWEEN inbound.sched_arr + INTERVAL 45 MINUTE AND inbound.sched_arr + INTERVAL 180 MINUTE
    QUALIFY row_number() OVER (PARTITION BY inbound.leg_id, onward.dest ORDER BY onward.sched_dep, onward.leg_id) = 1
), waits AS (
    SELECT planned.*,
           if(broken AND legs.left_at <= landed + INTERVAL 1440 MINUTE, epoch(legs.left_at - landed) / 60, NULL) AS wait
    FROM planned ASOF LEFT JOIN legs
      ON legs.op_carrier = planned.op_carrier AND legs.origin = airport AND legs.dest = target
     AND legs.left_at >= landed + INTERVAL 30 MINUTE
)
SELECT op_carrier, airport, year(due)::INT AS year, month(due)::INT AS month, count(*) AS connections,
       count(*) FILTER (broken IS NULL) AS unmeasured, count(*) FILTER (broken) AS missed,
       count(*) FILTER (broken AND wait IS NULL) AS stranded, avg(wait) AS avg_wait_minutes
FROM waits
GROUP BY ALL
