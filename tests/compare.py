"""Helpers for comparing Spark results with expected results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airledger.sources.tables import SCHEMAS
from airledger.statements import prepend_shared_statements


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def read_typed_flights(data_dir: str, condition: str = "true"):
    """Read the typed flights matching ``condition`` into a pandas DataFrame, without using Spark."""
    return run_sql(
        prepend_shared_statements(f"SELECT * FROM typed_flights WHERE {condition}"),
        data_dir,
    ).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, allowing floating-point values to differ by ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )[:3]
        assert not len(mismatches), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
