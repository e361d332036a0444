WITH headers AS (
    SELECT flight_files.file_id, coalesce(list_transform(fields, lambda name: lower(name)), []) AS header
    FROM flight_files LEFT JOIN file_lines ON file_lines.file_id = flight_files.file_id AND line_no = 1
), counted AS (
    SELECT headers.file_id,
           len(header)::INT AS header_fields,
           count(line_no) AS records,
           count(*) FILTER (len(fields) < len(header)) AS short_records,
           count(*) FILTER (len(fields) > len(header)) AS long_records,
           header
    FROM headers LEFT JOIN file_lines ON file_lines.file_id = headers.file_id AND line_no > 1
    GROUP BY headers.file_id, header
)
SELECT * EXCLUDE (header),
       nullif(array_to_string(list_filter(
           ['air_time', 'arr_delay', 'd_prcp', 'd_wspd', 'dep_delay', 'dest', 'fl_date',
            'o_prcp', 'o_wspd', 'op_carrier', 'origin', 'taxi_in', 'taxi_out'],
           lambda name: NOT list_contains(header, name)
       ), ','), '') AS missing_columns,
       CASE WHEN records = 0 THEN 'empty'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN short_records > 0 OR long_records > 0 THEN 'ragged'
            ELSE 'ok' END AS status
FROM counted
