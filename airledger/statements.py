"""Loader for the reference SQL statements that define each query's expected result independently of Spark.

Each statement is a ``.sql`` file next to the query's code, written for DuckDB against the input tables.
Tests compare each query with its reference statement; jobs never run them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Statements that others can reference as CTEs. Each may depend only on those listed before it.
_SHARED_STATEMENTS = (
    "sources/raw_flights",
    "sources/file_lines",
    "sources/file_records",
    "operators/typed_flights",
    "plans/route_summary",
    "plans/customers_table",
    "plans/airline_table",
    "plans/route_scores",
    "reports/carrier_month_scores",
    "timetable/planned_legs",
)


def load_statement(name: str) -> str:
    """Load the statement ``package/name`` as runnable SQL, including its dependencies."""
    return prepend_shared_statements(_read(name))


def prepend_shared_statements(sql: str) -> str:
    """Prepend the shared statements that ``sql`` depends on as CTEs."""
    ctes = []
    for statement_name in reversed(_SHARED_STATEMENTS):
        cte_name = statement_name.rpartition("/")[2]
        if any(
            re.search(rf"\b(FROM|JOIN) {cte_name}\b", query) for query in (sql, *ctes)
        ):
            ctes.insert(0, f"{cte_name} AS (\n{_read(statement_name)}\n)")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _read(name: str) -> str:
    return (_PACKAGE_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
