"""Helpers for writing Parquet tables. Missing parent folders are created."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.session import preferring
from airledger.sources.storage import Folder, bulk_listing, literal_path, read_parquet

# Partition column for tables partitioned by month or day.
PERIOD_COLUMN = "period"

_SMALL_TASKS_CONFIG = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# Keep splits small: a task buffers the rows it shuffles, at roughly 20x their Parquet size.
_SMALL_SPLITS_CONFIG = {"spark.sql.files.maxPartitionBytes": "16m"}
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new folder at ``location`` and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(location)
    return read_parquet(df.sparkSession, location, schema=df.schema)


def replace_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the published table at ``location`` and return a DataFrame that reads from it.

    Raises ``FileExistsError`` if the folder contains anything other than a table written by Spark,
    so that a mistyped path cannot delete unrelated files.
    """
    names = Folder(df.sparkSession, location).names()
    unexpected_names = [
        name for name in names if not _is_table_part(name, [*df.columns, PERIOD_COLUMN])
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{location} is not a Parquet table: it holds {unexpected_names[0]!r}"
        )
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    write_partitions(
        df, location, partition_by, "overwrite", partitionOverwriteMode=overwrite_mode
    )
    return read_parquet(df.sparkSession, location, schema=df.schema)


def write_partitions(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    mode: str = "error",
    **options,
) -> None:
    """Write ``df``, rebalancing so that small partitions get one file and large ones are split across tasks.

    Every file has a fixed overhead regardless of row count, so even tiny partitions are distributed across all cores.
    """
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    with preferring(df.sparkSession, _SMALL_TASKS_CONFIG if partition_by else {}):
        rebalanced_df.write.mode(mode).options(**options).partitionBy(
            *partition_by
        ).parquet(location)


def write_prepartitioned(df: DataFrame, location: str, mode: str = "error") -> None:
    """Write ``df`` partitioned by ``PERIOD_COLUMN``, assuming each task already holds only a few periods."""
    with preferring(df.sparkSession, _SMALL_SPLITS_CONFIG):
        df.write.mode(mode).partitionBy(PERIOD_COLUMN).parquet(location)


def list_period_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """Map each period under ``location`` to its partition folder name."""
    return {
        int(name.partition("=")[2]): name
        for name in Folder(spark, location).names(f"{PERIOD_COLUMN}=*")
    }


def count_rows_by_period(
    spark: SparkSession, base_path: str, folders: Sequence[str]
) -> dict[int, int]:
    """Count rows per period using only Parquet metadata. ``folders`` may be at any depth under ``base_path``."""
    if not folders:
        return {}
    reader = spark.read.schema(f"{PERIOD_COLUMN} INT").options(
        basePath=base_path, ignoreInvalidPartitionPaths=True
    )
    with bulk_listing(spark), preferring(spark, _AGGREGATE_PUSHDOWN_CONFIG):
        return dict(
            reader.parquet(*map(literal_path, folders))
            .groupBy(PERIOD_COLUMN)
            .count()
            .collect()
        )


def _is_table_part(name: str, columns: Sequence[str]) -> bool:
    column, separator, _ = name.partition("=")
    is_data_file = name.startswith("part-") and name.endswith(".parquet")
    return is_data_file or name.startswith("_") or bool(separator and column in columns)
