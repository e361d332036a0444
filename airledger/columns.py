"""Flight column names, grouped by usage."""

ROUTE_COLUMNS = ("origin", "dest")
CODE_COLUMNS = ("op_carrier", *ROUTE_COLUMNS)

# In minutes; a negative delay means the flight was early.
TIMING_COLUMNS = ("dep_delay", "arr_delay", "taxi_out", "taxi_in", "air_time")
# Precipitation (mm) and wind speed (km/h) at the origin and destination.
WEATHER_COLUMNS = ("o_prcp", "o_wspd", "d_prcp", "d_wspd")
MEASURE_COLUMNS = (*TIMING_COLUMNS, *WEATHER_COLUMNS)

# Columns a source file must contain for a refresh.
REQUIRED_COLUMNS = ("fl_date", *CODE_COLUMNS, *MEASURE_COLUMNS)
# All columns of a raw record, stored as strings.
RECORD_COLUMNS = ("fl_date", "op_carrier", "fl_num", *ROUTE_COLUMNS, *MEASURE_COLUMNS)
# Natural key of a flight, shared by all records for that flight.
FLIGHT_KEYS = ("flight_date", "op_carrier", "fl_num", *ROUTE_COLUMNS)
# Columns that uniquely identify a file delivery.
DELIVERY_COLUMNS = ("file_id", "landed_at")

# The grain of the published tables, in their column order.
ROUTE_MONTH_KEYS = ("op_carrier", "dest", "origin", "year", "month")
CARRIER_MONTH_KEYS = ("year", "month", "op_carrier")
