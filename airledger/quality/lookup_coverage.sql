WITH listed AS (
    SELECT 'origin' AS lookup, code, airport_name AS name FROM origin_airports
    UNION ALL SELECT 'dest', code, airport_name FROM dest_airports
    UNION ALL SELECT 'carrier', code, airline_name FROM carriers
), flown AS (
    SELECT unnest(['origin', 'dest', 'carrier']) AS lookup, unnest([origin, dest, op_carrier]) AS code FROM flights
), counted AS (
    SELECT lookup, code,
           count(*) FILTER (NOT is_listed) AS flights,
           count(*) FILTER (is_listed) AS lookup_rows,
           count(DISTINCT nullif(name, '')) AS distinct_names
    FROM (SELECT *, true AS is_listed FROM listed UNION ALL SELECT *, NULL, false FROM flown)
    WHERE code <> ''
    GROUP BY ALL
)
SELECT *,
       CASE WHEN lookup_rows = 0 THEN 'unmatched'
            WHEN lookup_rows > 1 THEN 'repeated'
            WHEN distinct_names = 0 THEN 'unnamed'
            WHEN flights = 0 THEN 'unused'
            ELSE 'ok' END AS status,
       (
           SELECT min(listed.code)
           FROM listed
           WHERE lookup_rows = 0 AND listed.code <> '' AND listed.lookup = counted.lookup
             AND lower(trim(listed.code, ' ')) = lower(trim(counted.code, ' '))
       ) AS suggested_code
FROM counted
