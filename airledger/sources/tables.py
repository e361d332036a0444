"""Schemas and readers for the landing tables, each stored as ``NAME.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from airledger.columns import CODE_COLUMNS, RECORD_COLUMNS
from airledger.functions.parsing import empty_as_null
from airledger.operators.cleaning import cast_and_flag_flights
from airledger.operators.naming import Lookups, as_lookup

SCHEMAS = {
    "flights": "file_id BIGINT, landed_at TIMESTAMP, "
    + ", ".join(f"{name} STRING" for name in RECORD_COLUMNS),
    "flight_files": "file_id BIGINT, file_path STRING, landed_at TIMESTAMP, csv_text STRING",
    "flight_legs": (
        "leg_id BIGINT, aircraft_id BIGINT, flight_date DATE, op_carrier STRING, fl_num STRING, origin STRING, "
        "dest STRING, sched_dep TIMESTAMP, sched_arr TIMESTAMP, dep_delay INT, arr_delay INT, taxi_out INT, taxi_in INT"
    ),
    "upload_events": (
        "event_id BIGINT, event_time TIMESTAMP, event_name STRING, "
        "object_key STRING, object_size BIGINT, file_id BIGINT"
    ),
    "origin_airports": "code STRING, airport_name STRING",
    "dest_airports": "code STRING, airport_name STRING",
    "carriers": "code STRING, airline_name STRING",
}
# Maps each lookup table to its name column. The order must match the fields of ``Lookups``.
LOOKUP_TABLES = {
    "origin_airports": "airport_name",
    "dest_airports": "airport_name",
    "carriers": "airline_name",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a landing table, which may be a single file or a folder with files at any depth."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table without transforming it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name), recursiveFileLookup=True
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights landing table, cast its columns and add flags."""
    return cast_and_flag_flights(read_table(spark, data_dir, "flights"))


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduled flight legs with their aircraft and times, converting empty strings to null."""
    return read_table(spark, data_dir, "flight_legs").withColumns(
        {name: empty_as_null(name) for name in (*CODE_COLUMNS, "fl_num")}
    )


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the origin, destination and carrier lookup tables."""
    lookups = (
        as_lookup(read_table(spark, data_dir, table_name), "code", name_column)
        for table_name, name_column in LOOKUP_TABLES.items()
    )
    return Lookups(*lookups)
