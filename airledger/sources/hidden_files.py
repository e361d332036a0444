"""Line reader for hidden files (names starting with ``_`` or ``.``), which Spark's readers skip.

Executors read these files through PyArrow file systems instead, with one task per file.
"""

import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from airledger.operators.sizing import repartition_across_cores

_SPLIT_BYTES = 8 * 1024 * 1024


def read_hidden_lines(files_df: DataFrame) -> DataFrame:
    """Read each ``line`` of the files in ``files_df``. ``split`` and ``line_no`` give the order within a file."""
    repartitioned_df = repartition_across_cores(
        files_df.select("source_file", "landed_at"), "source_file"
    )
    lines_df = repartitioned_df.mapInArrow(
        _read,
        "source_file STRING, landed_at TIMESTAMP, split LONG, line_no LONG, line BINARY",
    )
    return lines_df.withColumn("line", lines_df.line.cast("string"))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow.fs import FileSystem

    for batch in batches:
        for row_index, uri in enumerate(batch["source_file"].to_pylist()):
            fs, path = FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@%")
            )
            with io.BufferedReader(fs.open_input_stream(path)) as stream:
                for split_index in count():
                    lines = [
                        line.removesuffix(b"\n")
                        for line in stream.readlines(_SPLIT_BYTES)
                    ]
                    if not split_index:
                        lines[:1] = [
                            b"".join(lines[:1]).removeprefix(
                                "\N{BYTE ORDER MARK}".encode()
                            )
                        ]
                    if not lines:
                        break
                    line_columns = {
                        "split": [split_index] * len(lines),
                        "line_no": range(len(lines)),
                        "line": lines,
                    }
                    file_metadata = batch.take([row_index] * len(lines))
                    yield pa.record_batch(
                        {
                            **dict(
                                zip(file_metadata.column_names, file_metadata.columns)
                            ),
                            **line_columns,
                        }
                    )


# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
