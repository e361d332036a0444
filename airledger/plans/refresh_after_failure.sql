WITH published AS (
    SELECT summary.*
    FROM (
        SELECT op_carrier, dest, origin, year, month,
               count(*) FILTER (landed_at < TIMESTAMP '2024-07-01') AS earlier, count(*) AS everything
        FROM typed_flights
        GROUP BY ALL
    ) AS summary
    LEFT JOIN origin_airports AS origins ON origins.code = summary.origin
    LEFT JOIN dest_airports AS dests ON dests.code = summary.dest
    LEFT JOIN carriers ON carriers.code = summary.op_carrier
), stages AS (
    SELECT unnest(['first', 'failed']) AS stage, count(*) FILTER (earlier > 0) AS row_count, sum(earlier) AS total
    FROM published
    UNION ALL
    SELECT 'rerun', count(*), sum(everything) FROM published
)
SELECT stage, unnest(['customers', 'airline']) AS table_name, row_count, coalesce(total, 0)::BIGINT AS flights
FROM stages
