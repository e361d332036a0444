"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "x",
    "\x00\x00",
    "a b c",
    "İß ǅ ΣΑΣ",
    "日本語 🙂 𒀀",
    "é" * 80,
]
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "size",
    "score",
    "label",
    "kept",
    "start",
    "bytes",
    "chunk",
    "digest",
    "copies",
    "row",
    "c0",
    "words",
    "root",
    "token_ids",
    "pattern",
    "slice",
    "record_id",
    "original",
    "_other_doc_id",
    "a.b",
    "c`d",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an en or ul".split()
_FUNCTION_WORDS = "the the the of of and to in a is".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, about a third of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(seed: int, count: int = 120) -> str:
    """Generate ``count`` synthetic words grouped into sentences and lines."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    records = [
        (doc_id, text, "en", "web", len(text) if text else None)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to ``df``, with the column's name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def carries_clashing_columns(row, *replaced: str) -> bool:
    """Return whether all conflicting columns are preserved, ignoring those in ``replaced``."""
    return all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )


def has_python_evaluation(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python evaluation node."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` and ``pages`` tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
