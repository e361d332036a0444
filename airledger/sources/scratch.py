"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

import itertools
import re
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.storage import TemporaryFolder, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to storage and reads it back: either ``snapshot`` or ``Scratch.snapshot``.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to the system temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def is_scratch(location: str) -> bool:
    """Return whether ``location`` is in any application's ``Scratch`` folder."""
    return bool(re.search(r"/airledger-\w+-[0-9a-f]{32}(/|$)", location))


class Scratch(TemporaryFolder):
    """A per-job temporary folder on shared storage. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        super().__init__(spark, shared_folder(spark), f"airledger-{label}")
        self._spark = spark
        self._numbers = itertools.count()

    def snapshot(self, rows: DataFrame, **options) -> DataFrame:
        """Materialize ``rows`` to Parquet with the given writer ``options`` and read the result back.

        This truncates the lineage and gives Spark accurate size statistics, so a downstream join
        broadcasts the result if and only if it is small enough.
        """
        location = self.child(f"snapshot-{next(self._numbers)}")
        rows.write.options(**options).parquet(location)
        return read_parquet(self._spark, location, schema=rows.schema)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def snapshot(rows: DataFrame) -> DataFrame:
    """Create a ``Scratch.snapshot`` that is retained until the application exits, for lazily evaluated results."""
    return Scratch(rows.sparkSession).snapshot(rows)


def iterate(
    initial_df: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame, DataFrame], bool],
) -> DataFrame:
    """Apply ``step_fn`` repeatedly and return the first result for which ``until(current_df, previous_df)`` is true.

    Each iteration is materialized, so the query plan doesn't grow and executor loss reruns at most one iteration.
    """
    scratch = Scratch(initial_df.sparkSession)
    current_df = scratch.snapshot(initial_df)
    while True:
        with scratch:
            scratch = Scratch(initial_df.sparkSession)
            current_df, previous_df = scratch.snapshot(step_fn(current_df)), current_df
            if until(current_df, previous_df):
                return current_df
