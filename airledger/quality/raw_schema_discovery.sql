WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1) AS place, nullif(unnest(fields), '') AS text
    FROM file_lines
), counted AS (
    SELECT lower(names.text) AS column_name,
           count(DISTINCT names.file_id) AS files,
           count(cells.text) AS filled_values,
           count(*) FILTER (regexp_full_match(cells.text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
               AS number_values,
           count(try_cast(trim(cells.text) AS TIMESTAMP))
               FILTER (regexp_full_match(cells.text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'))
               AS date_values
    FROM (FROM cells WHERE line_no = 1 AND text IS NOT NULL) AS names
    LEFT JOIN cells ON cells.file_id = names.file_id AND cells.place = names.place AND cells.line_no > 1
    GROUP BY ALL
)
SELECT *,
       CASE WHEN number_values * 10 > filled_values * 9 THEN 'double'
            WHEN date_values * 10 > filled_values * 9 THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM counted
