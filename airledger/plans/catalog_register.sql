WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM airline_table) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), listed AS (
    SELECT column_name,
           list_position([
               'op_carrier', 'dest', 'origin', 'year', 'month', 'total_flights',
               'avg_dep_delay', 'avg_arr_delay', 'avg_taxi_out', 'avg_taxi_in', 'avg_air_time',
               'on_time_dep_pct', 'on_time_arr_pct', 'avg_o_prcp', 'avg_o_wspd', 'avg_d_prcp', 'avg_d_wspd',
               'origin_airport_name', 'dest_airport_name', 'carrier_full_name',
               'journey_friction_index', 'airport_bottleneck_score', 'airline_reliability_score',
               'weather_disruption_index', 'operational_health_score'
           ], column_name) AS position,
           CASE WHEN position <= 3 OR column_name LIKE '%_name' THEN 'string'
                WHEN position <= 5 THEN 'int'
                WHEN position = 6 THEN 'bigint'
                ELSE 'double' END AS data_type,
           filled_rows
    FROM filled
)
SELECT 'airline' AS table_name, * FROM listed
UNION ALL
SELECT 'customers', * FROM listed WHERE position <= 20
