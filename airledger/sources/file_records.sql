-- The records of all CSV files, each bound by its own file's header.
WITH headers AS (
    SELECT file_id, list_transform(fields, lambda name: lower(name)) AS header
    FROM file_lines
    WHERE line_no = 1
)
SELECT file_id,
       nullif(fields[list_position(header, 'fl_date')], '') AS fl_date,
       nullif(fields[list_position(header, 'op_carrier')], '') AS op_carrier,
       nullif(fields[list_position(header, 'origin')], '') AS origin,
       nullif(fields[list_position(header, 'dest')], '') AS dest,
       nullif(fields[list_position(header, 'dep_delay')], '') AS dep_delay,
       nullif(fields[list_position(header, 'arr_delay')], '') AS arr_delay,
       nullif(fields[list_position(header, 'taxi_out')], '') AS taxi_out,
       nullif(fields[list_position(header, 'taxi_in')], '') AS taxi_in,
       nullif(fields[list_position(header, 'air_time')], '') AS air_time,
       nullif(fields[list_position(header, 'o_prcp')], '') AS o_prcp,
       nullif(fields[list_position(header, 'o_wspd')], '') AS o_wspd,
       nullif(fields[list_position(header, 'd_prcp')], '') AS d_prcp,
       nullif(fields[list_position(header, 'd_wspd')], '') AS d_wspd
FROM file_lines JOIN headers USING (file_id)
WHERE line_no > 1
