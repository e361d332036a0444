WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id, flight_date ORDER BY sched_dep, leg_id)::INT AS leg_no
    FROM planned_legs
    WHERE aircraft_id IS NOT NULL AND flight_date IS NOT NULL AND sched_dep IS NOT NULL AND dep_delay IS NOT NULL
), traced AS (
    SELECT *, 0e0 AS inherited_delay, leg_id AS root_leg_id FROM numbered WHERE leg_no = 1
    UNION ALL
    SELECT leg.*,
           if(feeder.dest = leg.origin AND feeder.sched_arr IS NOT NULL AND feeder.arr_delay IS NOT NULL,
              greatest(0, least(
                  leg.dep_delay, feeder.arr_delay - greatest(0, epoch(leg.sched_dep - feeder.sched_arr) / 60 - 30))),
              0) AS minutes,
           if(minutes > 0, feeder.root_leg_id, leg.leg_id)
    FROM traced AS feeder JOIN numbered AS leg
      ON (leg.aircraft_id, leg.flight_date, leg.leg_no) = (feeder.aircraft_id, feeder.flight_date, feeder.leg_no + 1)
)
SELECT leg_id, aircraft_id, flight_date, leg_no, dep_delay, inherited_delay,
       greatest(0, dep_delay) - inherited_delay AS new_delay, root_leg_id,
       (SELECT coalesce(sum(inherited_delay), 0) FROM traced WHERE root_leg_id = leg.leg_id) AS knock_on_minutes
FROM traced AS leg
