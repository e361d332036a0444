WITH taxiing AS (
    SELECT leg_id, origin, taxi_out, sched_dep + to_minutes(dep_delay) AS gate, gate + to_minutes(taxi_out) AS take_off
    FROM planned_legs
    WHERE origin IS NOT NULL AND gate IS NOT NULL AND taxi_out > 0
), queued AS (
    SELECT leg.leg_id, leg.origin, year(leg.gate)::INT AS year, leg.taxi_out, (count(*) - 1)::INT AS queue_length
    FROM taxiing AS leg JOIN taxiing AS other
      ON other.origin = leg.origin AND other.gate <= leg.gate AND other.take_off > leg.gate
    GROUP BY ALL
)
SELECT origin, year, queue_length, count(*) AS departures, avg(taxi_out) AS avg_taxi_out,
       max(if(queue_length = 0, avg(taxi_out), NULL)) OVER (PARTITION BY origin, year) AS free_taxi_out
FROM queued
GROUP BY origin, year, queue_length
