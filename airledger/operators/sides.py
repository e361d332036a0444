"""Unpivoting flights into departure and arrival rows."""

from pyspark.sql import DataFrame

# Maps each output column to its (departure, arrival) source expressions.
_SIDE_EXPRESSIONS = {
    "side": ("'departure'", "'arrival'"),
    "airport": ("origin", "dest"),
    "delay": ("dep_delay", "arr_delay"),
    "on_time": ("on_time_dep", "on_time_arr"),
    "taxi": ("taxi_out", "taxi_in"),
    "prcp": ("o_prcp", "d_prcp"),
    "wspd": ("o_wspd", "d_wspd"),
}


def explode_airport_sides(flights: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each flight into one row per ``side`` (departure, arrival) in one scan, dropping null ``airport`` rows.

    Any ``columns`` listed in ``_SIDE_EXPRESSIONS`` take that side's value; the rest pass through unchanged.
    """
    side_columns = [
        "side",
        "airport",
        *(name for name in columns if name in _SIDE_EXPRESSIONS),
    ]
    stack_args = ", ".join(
        _SIDE_EXPRESSIONS[name][side_index]
        for side_index in (0, 1)
        for name in side_columns
    )
    shared_columns = (name for name in columns if name not in _SIDE_EXPRESSIONS)
    return flights.selectExpr(
        *shared_columns, f"stack(2, {stack_args}) AS ({', '.join(side_columns)})"
    ).filter("airport IS NOT NULL")
