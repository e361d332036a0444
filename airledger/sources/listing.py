"""Recursive file listing, including files that Spark's built-in listing skips."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airledger.sources.storage import Folder

# Folders where Spark and Hadoop store uncommitted or deleted files.
_WORKING_FOLDER = re.compile(
    r"_temporary$|_spark_metadata$|__magic|\.spark-staging|\.hive-staging|\.Trash"
)
_HIDDEN_PREFIXES = ("_", ".")


class InputError(ValueError):
    """Raised when input is missing, lacks a required column, or conflicts with previously ingested data."""


class ListedFile(NamedTuple):
    """A file's URI, size in bytes, and modification time in epoch milliseconds."""

    source_file: str
    size: int
    landed_at: int

    @property
    def location(self) -> str:
        """The percent-decoded URI, as Spark's readers expect it."""
        return unquote(self.source_file)

    @property
    def hidden(self) -> bool:
        """Whether Spark's readers would skip the file even when given its explicit path."""
        return self.source_file.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)


def list_files(
    spark: SparkSession, location: str, include_hidden_pattern: str | None = None
) -> list[ListedFile]:
    """Recursively list the files under ``location``, including empty ones.

    If a component of a file's path starts with ``_`` or ``.`` (e.g. marker and checksum files), the file
    is included only if its name matches the regex ``include_hidden_pattern``.
    """
    root = Folder(spark, location)
    if not root.holds("."):
        raise InputError(f"no input at {location}")
    files, pending = [], [([root.location], False)]
    while pending:
        folders, is_parent_hidden = pending.pop()
        subfolders = defaultdict(list)
        for uri, is_folder, size, modified_at in root.entries(folders):
            name = unquote(uri.rpartition("/")[2])
            is_hidden = is_parent_hidden or name.startswith(_HIDDEN_PREFIXES)
            if is_hidden and not include_hidden_pattern:
                continue
            if is_folder and not _WORKING_FOLDER.match(name):
                subfolders[is_hidden].append(unquote(uri))
            elif not is_folder and (
                not is_hidden or re.search(include_hidden_pattern, name)
            ):
                files.append(ListedFile(uri, size, modified_at))
        pending += [
            (locations, is_hidden) for is_hidden, locations in subfolders.items()
        ]
    return sorted(files)


def files_to_dataframe(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Convert a file listing to a DataFrame, with ``landed_at`` as a timestamp."""
    schema = pa.schema(
        {
            "source_file": pa.string(),
            "size": pa.int64(),
            "landed_at": pa.timestamp("ms", "UTC"),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], schema)
    )
