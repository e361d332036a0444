WITH RECURSIVE routes AS (
    SELECT DISTINCT op_carrier, origin, dest FROM raw_flights WHERE op_carrier IS NOT NULL AND origin <> dest
), reached (op_carrier, origin, dest, legs) USING KEY (op_carrier, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT reached.op_carrier, reached.origin, routes.dest, reached.legs + 1
    FROM reached
    JOIN routes ON routes.op_carrier = reached.op_carrier AND routes.origin = reached.dest
    ANTI JOIN recurring.reached AS known
      ON known.op_carrier = reached.op_carrier AND known.origin = reached.origin AND known.dest = routes.dest
    WHERE routes.dest <> reached.origin
)
SELECT * FROM reached
