"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so they work with any storage that Spark can read.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.session import preferring

_FOLDERS_PER_CALL = 100


class Folder:
    """A folder on any file system or object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def child(self, name: str) -> str:
        """Return the full path of ``name`` in this folder."""
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._new_path(self._path, name))

    def entries(self, folders: Sequence[str]) -> Iterator[tuple[str, bool, int, int]]:
        """Yield each entry's URI, folder flag, size in bytes, and modification time in epoch milliseconds.

        ``folders`` are the paths to list: this folder or any of its descendants.
        """
        split = getattr(self._jvm, "java.util.regex.Pattern").compile("\0").split
        to_paths = getattr(self._jvm, "org.apache.hadoop.util.StringUtils").stringToPath
        for start in range(0, len(folders), _FOLDERS_PER_CALL):
            statuses = self._files.listStatus(
                to_paths(split("\0".join(folders[start : start + _FOLDERS_PER_CALL])))
            )
            for uri, is_folder, size, modified_at in zip(
                *(reader(statuses) for reader in self._status_readers)
            ):
                # Normalize the URI to match Spark's ``_metadata.file_path``, which drops an empty authority.
                yield uri.replace(":///", ":/", 1), is_folder == "true", int(size), int(
                    modified_at
                )

    @cached_property
    def _status_readers(self) -> list[Callable]:
        getters = (
            "FileStatus.getPath Path.toUri",
            "FileStatus.isDirectory",
            "FileStatus.getLen",
        )
        return [
            _make_bulk_reader(self._jvm, chain.split())
            for chain in (*getters, "FileStatus.getModificationTime")
        ]

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching the glob ``pattern``, excluding those that start with ``.``."""
        statuses = self._files.globStatus(
            self._new_path(literal_path(self.location), pattern)
        )
        names = (status.getPath().getName() for status in statuses or [])
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder, failing if ``new_name`` already exists."""
        target = self._new_path(self._path, new_name)
        if self._files.exists(target) or not self._files.rename(
            self._new_path(self._path, name), target
        ):
            raise FileExistsError(self.child(new_name))

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def read_parquet(
    spark: SparkSession, *locations: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the given Parquet folders without glob expansion. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with bulk_listing(spark):
        df = reader.parquet(*map(literal_path, locations))
    return df if locations else df.limit(0)


def bulk_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def literal_path(location: str) -> str:
    """Escape glob characters in ``location`` so that readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def _make_bulk_reader(jvm, getters: Sequence[str]) -> Callable:
    """Build a function that maps a chain of Hadoop getters over a Java array and returns the results as strings.

    A Py4J call takes longer than listing a file, so this avoids making one per element.
    """
    find_class = getattr(jvm, "org.apache.commons.lang3.ClassUtils").getClass
    method_lookup = getattr(jvm, "java.lang.invoke.MethodHandles").publicLookup()
    create_proxy = getattr(
        jvm, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance
    get_iterator = getattr(
        jvm, "org.apache.commons.collections4.IteratorUtils"
    ).getIterator
    transform = getattr(jvm, "org.apache.commons.collections4.CollectionUtils").collect
    join = getattr(jvm, "org.apache.hadoop.util.StringUtils").join

    def make_transformer(getter: str):
        class_name, method_name = getter.split(".")
        method = find_class(f"org.apache.hadoop.fs.{class_name}").getMethod(
            method_name, None
        )
        return create_proxy(
            find_class("org.apache.commons.collections4.Transformer"),
            method_lookup.unreflect(method),
        )

    transformers = [make_transformer(getter) for getter in getters]
    return lambda array: join(
        "\n", reduce(transform, transformers, get_iterator(array))
    ).splitlines()
