-- The header and the records of each CSV file, numbered from 1, as lists of unquoted fields.
SELECT file_id, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
               regexp_extract_all(
                   replace(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), chr(13) || chr(10), chr(10)),
                   '(?:[^"\n]|"[^"]*"|")+'
               ) AS lines
        FROM flight_files
    )
)
