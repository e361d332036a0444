"""A table partitioned by period (month or day), with atomic updates across partitions."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from airledger.operators.joins import join_groups
from airledger.operators.periods import (
    PeriodSize,
    collect_period_sizes,
    reduce_by_period,
    add_stored_counts,
)
from airledger.sources.journal import Journal
from airledger.sources.parquet import (
    PERIOD_COLUMN,
    count_rows_by_period,
    list_period_folders,
    write_prepartitioned,
    write_partitions,
    write_table,
)
from airledger.sources.storage import Folder, literal_path, read_parquet


def generate_change_id() -> str:
    """Generate a unique ID for a change that has no natural identifier."""
    return f"run{uuid.uuid4().hex}"


class PeriodTable:
    """A Parquet table with one folder per period and a journal whose latest entry lists the current folders.

    An update writes new folders for the affected periods only, then commits a journal entry. Readers
    never see a partial update, and a failure at any point loses no data. Each entry records its
    change ID so that replayed changes can be detected.

    Only one writer at a time is supported. An instance sees a snapshot of the table as of when it was opened,
    plus its own updates. Files are never deleted; ``list_superseded_folders`` lists the folders that can be expired.
    """

    def __init__(self, spark: SparkSession, location: str, period_expr: Column):
        """``period_expr`` computes a row's month or day as an integer, like the helpers in ``functions.dates``."""
        self.spark = spark
        self._period = period_expr
        self._folder = Folder(spark, location)
        self._journal = Journal(spark, self._folder.child("index"))

    @property
    def last_change(self) -> str | None:
        """The ID of the latest change, or None if the table has never been written."""
        return self._journal.latest.get("change")

    def has_applied(self, change: str) -> bool:
        """Return whether ``change`` is the latest change, the only one that a restarted stream replays."""
        return change == self.last_change

    def periods(self) -> dict[int, str]:
        """Map each non-empty period to its partition folder."""
        return {
            period: self._folder.child(folder)
            for period, folder in sorted(self._folders().items())
        }

    def periods_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct periods in ``df``. The result is small, with at most one value per month or day."""
        return [row[0] for row in df.select(self._period).distinct().collect()]

    def read(
        self, periods: Iterable[int] | None = None, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given ``periods``, or the whole table by default.

        If the table has never been written, return an empty DataFrame with the schema of ``like``, or raise without it.
        """
        if self.last_change is None:
            if like is None:
                raise FileNotFoundError(f"no table at {self._folder.location}")
            return like.limit(0)
        period_folders = self.periods()
        selected_periods = (
            period_folders.keys()
            if periods is None
            else period_folders.keys() & set(periods)
        )
        schema = StructType.fromJson(self._journal.latest["schema"])
        return read_parquet(
            self.spark,
            *(period_folders[period] for period in sorted(selected_periods)),
            schema=schema,
        )

    def replace(self, df: DataFrame, periods: Iterable[int], change: str) -> None:
        """Clear ``periods`` and overwrite every period present in ``df``."""
        version = self._new_version()
        write_partitions(
            df.withColumn(PERIOD_COLUMN, self._period),
            self._folder.child(version),
            [PERIOD_COLUMN],
        )
        self._commit(version, df.schema, periods, change)

    def keep_greatest(
        self,
        df: DataFrame,
        keys: Sequence[str],
        count_column: str,
        change: str,
        bucket_counts_df: DataFrame | None = None,
    ) -> None:
        """Merge and deduplicate ``df`` in one shuffle, skipping a replayed change. ``keys`` must determine the period.

        For each key, keep the existing or new row with the greatest remaining columns, compared in column order.
        Its ``count_column`` is set to the sum over all rows with that key.

        If ``bucket_counts_df`` provides the row ``count`` of ``df`` grouped by ``key_bucket`` and the columns that the
        period is derived from, the existing and new rows are scanned only once.
        """
        if self.has_applied(change):
            return
        affected_periods = (
            self.periods_of(df if bucket_counts_df is None else bucket_counts_df)
            if self._folders()
            else []
        )
        sizes = None if bucket_counts_df is None else self._sizes_with(bucket_counts_df)
        values_struct = struct(*df.drop(*keys, count_column).columns).alias("values")
        combined_df = self.read(affected_periods, like=df).unionByName(df)
        packed_df = combined_df.select(
            self._period.alias(PERIOD_COLUMN), *keys, values_struct, count_column
        )
        aggregates = F.max("values").alias("values"), F.sum(count_column).alias(
            count_column
        )
        aggregated_df = reduce_by_period(packed_df, keys, *aggregates, sizes=sizes)
        deduplicated_df = aggregated_df.select(
            *keys, "values.*", count_column, PERIOD_COLUMN
        )
        version = self._new_version()
        write_prepartitioned(deduplicated_df, self._folder.child(version))
        self._commit(
            version,
            deduplicated_df.drop(PERIOD_COLUMN).schema,
            affected_periods,
            change,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: str,
    ) -> None:
        """Rewrite the periods present in ``df`` as ``merge_fn(existing_df, df)``, skipping a replayed change."""
        if not self.has_applied(change):
            affected_periods = self.periods_of(df) if self._folders() else []
            self.replace(
                merge_fn(self.read(affected_periods, like=df), df),
                affected_periods,
                change,
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        change: str,
        keep: Column | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``. Rows that fail the ``keep`` condition delete their matches and are not inserted."""
        upserts_df = df if keep is None else df.filter(keep)
        self.merge(
            df,
            lambda existing_df, new_df: join_groups(
                existing_df, new_df, keys, "anti"
            ).unionByName(upserts_df),
            change,
        )

    def attach(self, name: str, df: DataFrame, change: str) -> DataFrame:
        """Append ``df`` to the side table ``name``. The rows become visible once ``change`` is committed."""
        return write_table(df, self._folder.child(f"{name}/change={change}"))

    def attached(self, name: str, *, like: DataFrame | None = None) -> DataFrame:
        """Read the side table ``name``, excluding rows from uncommitted changes."""
        if like is not None and not (self.last_change and self._folder.holds(name)):
            return like.limit(0)
        commits_df = self.spark.read.json(
            literal_path(self._journal.folder.location), schema="change STRING"
        )
        return (
            read_parquet(self.spark, self._folder.child(name))
            .join(commits_df, "change", "semi")
            .drop("change")
        )

    def last_attached(self, name: str) -> DataFrame:
        """Read the rows that the latest change added to the side table ``name``."""
        return read_parquet(
            self.spark, self._folder.child(f"{name}/change={self.last_change}")
        )

    def _sizes_with(self, bucket_counts_df: DataFrame) -> dict[int, PeriodSize]:
        sizes = collect_period_sizes(
            bucket_counts_df.withColumn(PERIOD_COLUMN, self._period)
        )
        existing_folders = [
            folder for period, folder in self.periods().items() if period in sizes
        ]
        return add_stored_counts(
            sizes,
            count_rows_by_period(self.spark, self._folder.location, existing_folders),
        )

    def _new_version(self) -> str:
        return f"data/{self._journal.length:010d}-{uuid.uuid4().hex}"

    def _commit(
        self, version: str, schema: StructType, periods: Iterable[int], change: str
    ) -> None:
        cleared_periods = set(periods)
        current_folders = {
            period: folder
            for period, folder in self._folders().items()
            if period not in cleared_periods
        }
        new_folders = list_period_folders(self.spark, self._folder.child(version))
        current_folders |= {
            period: f"{version}/{name}" for period, name in new_folders.items()
        }
        self._journal.append(
            {"change": change, "schema": schema.jsonValue(), "periods": current_folders}
        )

    def _folders(self) -> dict[int, str]:
        return {
            int(period): folder
            for period, folder in self._journal.latest.get("periods", {}).items()
        }


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the folders that the table at ``location`` no longer references, for a retention job to expire.

    Folders from an update that may still be in progress are excluded.
    """
    table_folder = Folder(spark, location)
    journal = Journal(spark, table_folder.child("index"))
    data_folder = Folder(spark, table_folder.child("data"))
    versions = (
        data_folder.child(name)
        for name in data_folder.names()
        if int(name.partition("-")[0]) < journal.length
    )
    folders = {
        f"{version}/{name}"
        for version in versions
        for name in list_period_folders(spark, version).values()
    }
    return sorted(
        folders
        - set(map(table_folder.child, journal.latest.get("periods", {}).values()))
    )
