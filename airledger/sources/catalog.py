"""Register Parquet directories in the catalog so that published tables can be queried with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from airledger.sources.parquet import PERIOD_COLUMN
from airledger.sources.storage import Folder

DATABASE = "analytics_db"


class CatalogError(RuntimeError):
    """Raised when a table name conflicts with a catalog object that must not be replaced."""


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_to_location_literal(spark, location)}"
    )


def register_table(
    spark: SparkSession, database: str, table_name: str, location: str
) -> None:
    """Create or update an external table, inferring its schema from the files at ``location``.

    An unpartitioned table with an unchanged schema is repointed and refreshed in place, so it stays
    available to readers. Data files are never modified: a managed table raises ``CatalogError``,
    since dropping it would delete its files.
    """
    qualified_name = quoted(database, table_name)
    details = _get_table_details(spark, qualified_name)
    if details and details["Type"] != "EXTERNAL":
        raise CatalogError(f"{qualified_name} exists and is not an external table")
    # Period partitions are a storage detail and are not exposed as a table column.
    is_partitioned = any(
        not dir_name.startswith(f"{PERIOD_COLUMN}=")
        for dir_name in Folder(spark, location).names("*=*")
    )
    # Read the schema first so that unreadable files fail the job before the existing table is dropped.
    schema = (
        spark.read.parquet(location, recursiveFileLookup=not is_partitioned).schema
        if details
        else None
    )
    is_reusable = (
        not is_partitioned
        and "recursivefilelookup=true" in details.get("Storage Properties", "").lower()
    )
    if (
        is_reusable
        and details.get("Provider") == "parquet"
        and spark.table(qualified_name).schema == schema
    ):
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_to_location_literal(spark, location)}"
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        options = f"recursiveFileLookup '{str(not is_partitioned).lower()}'"
        spark.sql(
            f"CREATE TABLE {qualified_name} USING parquet OPTIONS ({options}) LOCATION {_to_location_literal(spark, location)}"
        )
        if is_partitioned:
            spark.catalog.recoverPartitions(qualified_name)
    spark.catalog.refreshTable(qualified_name)


def read_catalog_table(
    spark: SparkSession, table_name: str, database: str = DATABASE
) -> DataFrame:
    """Read a registered table through the catalog."""
    return spark.table(quoted(database, table_name))


def get_table_location(
    spark: SparkSession, table_name: str, database: str = DATABASE
) -> str | None:
    """Return the table's location, an empty string if it has none, or None if the table does not exist."""
    details = _get_table_details(spark, quoted(database, table_name))
    return details.get("Location", "") if details else None


def describe_columns(
    spark: SparkSession, table_name: str, database: str = DATABASE
) -> DataFrame:
    """Return one row per column of a catalog table, with its data type and non-null count (``filled_rows``)."""
    df = read_catalog_table(spark, table_name, database)
    non_null_counts = df.selectExpr(
        f"array({', '.join(f'count({quoted(column)})' for column in df.columns)}) AS counts"
    )
    column_names, data_types = (
        lit([value.lower() for value in values]) for values in zip(*df.dtypes)
    )
    return non_null_counts.selectExpr(
        "posexplode(counts) AS (index, filled_rows)"
    ).select(
        lit(table_name).alias("table_name"),
        get(column_names, "index").alias("column_name"),
        (col("index") + 1).alias("position"),
        get(data_types, "index").alias("data_type"),
        "filled_rows",
    )


def quoted(*parts: str) -> str:
    """Build a qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _get_table_details(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(qualified_name):
        return {}
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
    }


def _to_location_literal(spark: SparkSession, location: str) -> str:
    """Return the absolute path as a SQL string literal, since Spark resolves relative paths against the warehouse."""
    absolute_path = Folder(spark, location).location
    return "'" + absolute_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
