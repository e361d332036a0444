WITH RECURSIVE links AS (
    SELECT op_carrier, year, month, unnest([origin, dest]) AS airport, unnest([dest, origin]) AS other,
           unnest([count(*), 0]) AS departures
    FROM typed_flights
    WHERE op_carrier IS NOT NULL AND year IS NOT NULL AND origin <> dest
    GROUP BY op_carrier, year, month, origin, dest
), reached AS (
    -- Only a code that is smaller than all its neighbours can name a piece.
    SELECT op_carrier, year, month, airport, airport AS start
    FROM links
    GROUP BY op_carrier, year, month, airport
    HAVING airport < min(other)
    UNION
    SELECT op_carrier, year, month, other, start
    FROM reached JOIN links USING (op_carrier, year, month, airport)
    WHERE other > start
), labelled AS (
    SELECT op_carrier, year, month, airport, min(start) AS component FROM reached GROUP BY ALL
)
SELECT op_carrier, year, month, airport, component,
       count(*) OVER piece AS component_airports,
       (sum(sum(departures)) OVER piece)::BIGINT AS component_flights
FROM labelled JOIN links USING (op_carrier, year, month, airport)
GROUP BY op_carrier, year, month, airport, component
WINDOW piece AS (PARTITION BY op_carrier, year, month, component)
