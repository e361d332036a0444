"""DataFrame helpers shared by the corpus operators."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    row_number,
    spark_partition_id,
    split,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airledger.llm.arrays import slice_by_size
from airledger.session import preferring
from airledger.sources.catalog import quoted
from airledger.sources.scratch import Scratch

BLOCK_BYTES = 1 << 20
# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Keep Arrow batches small: several copies of each are held in memory on the round trip to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_STEP_SETTINGS = {
    _BATCH_SETTING: _BATCH_BYTES,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task retried after executor loss may pack its rows differently. If so, retry all tasks that read the shuffle.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on whitespace. Splitting on a single character is twice as fast as using a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def stored(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialise ``df`` as a table in shared storage for the lifetime of ``scratch``, or of the application if omitted.

    Upstream shuffle files are cleaned up immediately, so a job only needs enough disk for its largest step.
    """
    with preferring(df.sparkSession, _STEP_SETTINGS):
        return (scratch or Scratch(df.sparkSession)).snapshot(df)


def attach(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df`` on ``keys`` with null-safe equality. It must have at most one narrow row per key.

    Uses a shuffle hash join with ``lookup_df`` as the build side to avoid sorting long texts.
    """
    key_aliases = {key: temp_column_name() for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    left_df = df.drop(*(name for name in lookup_df.columns if name not in keys))
    return left_df.join(
        lookup_df.withColumnsRenamed(key_aliases).hint("shuffle_hash"),
        join_condition,
        "left",
    ).drop(*key_aliases.values())


def with_row_index(df: DataFrame, order_by: Column, index_col: str) -> DataFrame:
    """Append a zero-based row index ordered by ``order_by``. Range partitions are counted, then numbered in parallel."""
    partition_col = temp_column_name()
    partitioned = stored(
        df.repartitionByRange(order_by).withColumn(partition_col, spark_partition_id())
    )
    row_counts = dict(partitioned.groupBy(partition_col).count().collect())
    offsets = itertools.accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    local_index = (
        row_number()
        .over(Window.partitionBy(partition_col).orderBy(order_by))
        .cast("long")
        - 1
    )
    return partitioned.withColumn(
        index_col, lit(list(offsets))[col(partition_col)] + local_index
    ).drop(partition_col)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: int | str, block_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_size`` bytes or list elements in ``column``. Rows are never split."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in slice_by_size(sizes.fill_null(0).to_numpy(), block_size):
            yield batch[row_slice]


def append_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Iterable],
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    Blocks are sized by the first input, so a task's memory is bounded by its longest row. Spark only reads the Arrow
    batch size limit at execution time, so if the session has none, a small one is set permanently.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = df.drop(*computed_schema.names).columns
    input_df = df.select(*map(quoted, passthrough_cols), *inputs).toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + len(inputs)))
    )
    num_passthrough = len(passthrough_cols)
    output_schema = StructType(
        [*input_df.schema.fields[:num_passthrough], *computed_schema.fields]
    )
    arrow_types = [to_arrow_type(field.dataType) for field in computed_schema]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, num_passthrough, block_size):
            computed = [
                pc.cast(column, dtype)
                for column, dtype in zip(
                    compute(*block.columns[num_passthrough:]), arrow_types
                )
            ]
            yield pa.record_batch(
                [*block.columns[:num_passthrough], *computed], names=output_schema.names
            )
        # Release unused Arrow memory, since the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *computed_schema.names
    )
