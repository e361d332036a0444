"""Helpers for testing queries on small synthetic inputs against hand-computed expected rows."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tests.tables import make_flight

day = date.fromisoformat


def flights(column: str, *values, **overrides) -> list[dict]:
    """Build one default flight record per value of ``column``, applying ``overrides`` to each."""
    return [make_flight(**{column: value}, **overrides) for value in values]


def assert_rows(result_df: DataFrame, *expected: tuple) -> None:
    """Assert that ``result_df`` contains exactly the expected rows, in any order."""
    actual = result_df.toArrow()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected_rows, actual.schema))
