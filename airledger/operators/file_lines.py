"""Represent CSV files as a DataFrame of lines, each with the header of its source file.

The schema is the file key columns, then ``header`` (lowercase column names, empty if the file has
none), ``positions`` (the index of each required column, or -1) and ``line`` (a complete record, including
quoted line breaks). A row with a null ``line`` is a placeholder that retains files with no records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    lower,
    min_by,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from airledger.columns import REQUIRED_COLUMNS
from airledger.functions.csv_text import (
    checked_lines,
    split_fields,
    count_quotes,
    split_lines,
    strip_trailing_cr,
)
from airledger.operators.joins import join_groups
from airledger.operators.sizing import repartition_across_cores
from airledger.sources.scratch import Materializer

# Maximum size of a file parsed by a single task, well below Spark's default split size.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024


def with_layout(files: DataFrame, header_line: Column) -> DataFrame:
    """Add ``header`` and ``positions`` to a DataFrame with one row per file."""
    header = coalesce(split_fields(lower(header_line)), array())
    positions = ", ".join(map(_header_position_sql, REQUIRED_COLUMNS))
    return files.withColumn("header", header).withColumn(
        "positions", expr(f"array({positions})")
    )


def split_files(files: DataFrame, keys: Sequence[str], text_column: str) -> DataFrame:
    """Split the full file contents in ``text_column`` into lines, without a shuffle."""
    lines = files.select(*keys, split_lines(col(text_column)).alias("lines"))
    return with_layout(lines, get("lines", 0)).selectExpr(
        *keys,
        "header",
        "positions",
        "explode_outer(slice(lines, 2, size(lines))) AS line",
    )


def split_and_rebalance_files(
    files: DataFrame,
    keys: Sequence[str],
    text_column: str,
    max_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Apply ``split_files``, then repartition only the lines of large files across all cores."""
    is_small = octet_length(text_column) <= max_file_bytes
    small_df, large_df = (
        split_files(files.filter(condition), keys, text_column)
        for condition in (is_small, ~is_small)
    )
    return small_df.unionByName(repartition_across_cores(large_df))


def assemble_lines(
    lines: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Build the same output as ``split_files`` from ``line`` rows ordered by ``split`` and ``line_no``.

    A line continues a record if an odd number of quotes precede it and another follows. Lines are sorted
    only within their split, and only records that cross a split boundary are shuffled to a single task.
    """
    lines = materialize(
        lines.withColumns(
            {
                "line": strip_trailing_cr(col("line")),
                "quotes": count_quotes(col("line")),
            }
        )
    )
    file_window = Window.partitionBy(*keys)
    split_quotes = lines.groupBy(*keys, "split").agg(F.sum("quotes").alias("quotes"))
    prior_quotes = F.sum("quotes").over(file_window.orderBy("split")) - col("quotes")
    quote_counts = split_quotes.select(
        *keys,
        "split",
        prior_quotes.alias("earlier"),
        F.sum("quotes").over(file_window).alias("total"),
    )

    def in_quotes(running_quotes: Column) -> Column:
        return (running_quotes % 2 == 1) & (running_quotes < col("total"))

    def merge_fragments(fragments: DataFrame, *partition_keys: str) -> DataFrame:
        record_id = count_if(~col("continues")).over(
            Window.partitionBy(*partition_keys).orderBy("place")
        )
        text = array_join(
            sort_array(collect_list(struct("place", "line")))["line"], "\n"
        )
        boundary_flags = F.min("continues").alias("continues"), F.min(
            "unfinished"
        ).alias("unfinished")
        grouped = fragments.withColumn("record", record_id).groupBy(
            *partition_keys, "record"
        )
        return grouped.agg(
            F.min("place").alias("place"), text.alias("line"), *boundary_flags
        ).drop("record", "split")

    running_quotes = col("earlier") + F.sum("quotes").over(
        Window.partitionBy(*keys, "split").orderBy("place")
    )
    indexed_lines = join_groups(
        lines, materialize(quote_counts), [*keys, "split"]
    ).withColumn("place", struct("split", "line_no"))
    flagged_lines = indexed_lines.withColumns(
        {
            "continues": in_quotes(running_quotes - col("quotes")),
            "unfinished": in_quotes(running_quotes),
        }
    )
    fragments = materialize(merge_fragments(flagged_lines, *keys, "split"))
    crosses_split = col("continues") | col("unfinished")
    merged = fragments.filter(~crosses_split).unionByName(
        merge_fragments(fragments.filter(crosses_split), *keys)
    )
    records = merged.select(
        *keys, "place", posexplode(checked_lines(col("line"))).alias("part", "line")
    )

    position = when(col("line") != "", struct("place", "part"))
    headers = records.groupBy(*keys).agg(
        F.min(position).alias("first"), min_by("line", position).alias("header_line")
    )
    with_headers = join_groups(
        records, materialize(with_layout(headers, col("header_line"))), keys
    )
    return with_headers.select(
        *keys,
        "header",
        "positions",
        when(position != col("first"), col("line")).alias("line"),
    )


def parse_flight_records(
    lines: DataFrame, keys: Sequence[str], columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse each line into a raw flight record, resolving ``columns`` against its file's header.

    Values are unquoted but not trimmed. Empty and missing fields become null.
    """
    index_exprs = (
        (
            f"positions[{REQUIRED_COLUMNS.index(name)}]"
            if name in REQUIRED_COLUMNS
            else _header_position_sql(name)
        )
        for name in columns
    )
    value_exprs = (
        f"nullif(get(fields, {index_expr}), '') AS {name}"
        for name, index_expr in zip(columns, index_exprs)
    )
    return (
        lines.filter("line IS NOT NULL")
        .withColumn("fields", split_fields(col("line")))
        .selectExpr(*keys, *value_exprs)
    )


def _header_position_sql(name: str) -> str:
    return f"CAST(array_position(header, '{name}') AS INT) - 1"
