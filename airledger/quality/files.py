"""Validation and schema inference for raw CSV files. Both take the lines DataFrame from ``operators.file_lines``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    size,
    when,
)

from airledger.columns import REQUIRED_COLUMNS
from airledger.functions.csv_text import split_fields
from airledger.functions.parsing import iso_date, number

# A type is inferred when more than this percentage of a column's non-empty values parse as that type.
TYPE_MAJORITY_PCT = 90


def validate_files(lines: DataFrame, file_key: str) -> DataFrame:
    """Return each file's missing columns, counts of records with too few or too many fields, and status.

    Malformed files are reported in the output and never cause the check to fail.
    """
    field_counts = lines.select(
        file_key, "header", array_size(split_fields(col("line"))).alias("fields")
    )
    file_stats = field_counts.groupBy(file_key, "header").agg(
        count("fields").alias("records"),
        count_if(col("fields") < size("header")).alias("short_records"),
        count_if(col("fields") > size("header")).alias("long_records"),
    )
    missing_cols = nullif(
        array_join(array_except(lit(sorted(REQUIRED_COLUMNS)), "header"), ","), lit("")
    )
    status = (
        when(col("records") == 0, "empty")
        .when(missing_cols.isNotNull(), "missing_columns")
        .when(col("short_records") + col("long_records") > 0, "ragged")
        .otherwise("ok")
    )
    return file_stats.select(
        file_key,
        size("header").alias("header_fields"),
        "records",
        "short_records",
        "long_records",
        missing_cols.alias("missing_columns"),
        status.alias("status"),
    )


def discover_schema(lines: DataFrame, file_key: str) -> DataFrame:
    """Return one row per column name found in any header, with its file count and inferred type."""
    fields = (
        lines.withColumn("values", split_fields(col("line")))
        .selectExpr(file_key, "values", "posexplode(header) AS (position, column_name)")
        .filter("column_name != ''")
        .selectExpr(
            file_key, "column_name", "nullif(get(values, position), '') AS value"
        )
        .withColumn("day", iso_date("value"))
    )
    column_stats = fields.groupBy("column_name").agg(
        count_distinct(file_key).alias("files"),
        count("value").alias("filled_values"),
        count(when(isnull("day"), number("value"))).alias("number_values"),
        count("day").alias("date_values"),
    )
    threshold = col("filled_values") * TYPE_MAJORITY_PCT
    inferred_type = (
        when(col("number_values") * 100 > threshold, "double")
        .when(col("date_values") * 100 > threshold, "timestamp")
        .otherwise("string")
    )
    return column_stats.withColumn("inferred_type", inferred_type)
