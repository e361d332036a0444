"""Enrich rows with airport and carrier names from the manually maintained lookup tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from airledger.functions.parsing import empty_as_null
from airledger.operators.joins import broadcast_if_small

# Maps each code column to its name column in the published output.
NAME_COLUMNS = {
    "origin": "origin_airport_name",
    "dest": "dest_airport_name",
    "op_carrier": "carrier_full_name",
}


class Lookups(NamedTuple):
    """A (``code``, ``name``) lookup table for each code column. The two airport lookups may be inconsistent."""

    origin: DataFrame
    dest: DataFrame
    op_carrier: DataFrame


def as_lookup(df: DataFrame, code_column: str, name_column: str) -> DataFrame:
    """Select two columns of ``df`` as a (``code``, ``name``) lookup table."""
    return df.select(empty_as_null(code_column), empty_as_null(name_column)).toDF(
        "code", "name"
    )


def attach_name(df: DataFrame, lookup: DataFrame, code_column: str) -> DataFrame:
    """Left join ``lookup`` to add the name column for ``code_column``.

    Codes must match exactly. Rows with a null or unknown code are kept with a null name. Duplicate
    codes in the lookup produce duplicate rows, because picking one name would hide the data quality issue;
    ``quality.lookups`` detects such codes.
    """
    name_column = NAME_COLUMNS[code_column]
    joined_df = df.join(
        broadcast_if_small(lookup).toDF(code_column, name_column), code_column, "left"
    )
    return joined_df.selectExpr(*(f"`{column}`" for column in df.columns), name_column)


def attach_names(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the origin, destination and carrier name columns to ``df``."""
    for code_column, lookup in lookups._asdict().items():
        df = attach_name(df, lookup, code_column)
    return df
