"""Readers for raw CSV input: flight files (listed recursively) and lookup tables."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    when,
)

from airledger.columns import REQUIRED_COLUMNS
from airledger.functions.csv_text import count_quotes, strip_trailing_cr
from airledger.operators.file_lines import (
    MAX_WHOLE_FILE_BYTES,
    assemble_lines,
    parse_flight_records,
    split_files,
    with_layout,
)
from airledger.operators.joins import join_groups
from airledger.operators.naming import Lookups, as_lookup
from airledger.sources.hidden_files import read_hidden_lines
from airledger.sources.listing import (
    InputError,
    ListedFile,
    files_to_dataframe,
    list_files,
)
from airledger.sources.scratch import Materializer, snapshot
from airledger.sources.storage import Folder, bulk_listing, literal_path

# Comma-separated with a header row. Quotes inside a quoted field are escaped by doubling.
CSV_OPTIONS = {"header": True, "sep": ",", "quote": '"', "escape": '"'}
# Column names in the lookup files.
CODE_HEADER = "Code"
AIRPORT_HEADER = "Airport Name"
AIRLINE_HEADER = "Airline Name"

_CSV_NAME_PATTERN = r"(?i)\.csv(\.gz|\.bz2|\.zst)?$"
_FILE_KEYS = ["source_file", "landed_at"]
# Target bytes per task for small files, and the estimated cost of opening a file, in equivalent bytes parsed.
_TASK_BYTES = 32 * 1024 * 1024
_OPEN_COST_BYTES = 16 * 1024


@dataclass(frozen=True)
class RawFeed:
    """Locations of the raw input files.

    Attributes:
        folder: Root folder of the flight files, searched recursively. Each file is parsed using its own header.
        origin_lookup, dest_lookup, carrier_lookup: Path to one CSV file each.
        uniform: Whether all flight files share a header and each fits in one task. Saves a pass over the data.
    """

    folder: str
    origin_lookup: str
    dest_lookup: str
    carrier_lookup: str
    uniform: bool = False

    def flights(self, spark: SparkSession) -> DataFrame:
        """Read the raw flight records from all files."""
        return (read_uniform_flights if self.uniform else read_mixed_flights)(
            spark, self.folder
        )

    def require_apart(self, spark: SparkSession, *output_paths: str) -> None:
        """Raise ``InputError`` if an output path is inside the raw folder, where it would be ingested as input."""
        for output_path in output_paths:
            if (
                Folder(spark, output_path)
                .child("")
                .startswith(Folder(spark, self.folder).child(""))
            ):
                raise InputError(
                    f"{output_path} lies inside the raw folder {self.folder}"
                )

    def lookups(self, spark: SparkSession) -> Lookups:
        """Read the origin, destination and carrier lookup tables."""
        return Lookups(
            origin=read_lookup(spark, self.origin_lookup, AIRPORT_HEADER),
            dest=read_lookup(spark, self.dest_lookup, AIRPORT_HEADER),
            op_carrier=read_lookup(spark, self.carrier_lookup, AIRLINE_HEADER),
        )


def list_delivered_files(spark: SparkSession, folder: str) -> list[ListedFile]:
    """List the files under a raw folder. Hidden paths (``_`` or ``.`` prefix) are included only for CSV file names."""
    return list_files(spark, folder, _CSV_NAME_PATTERN)


def read_lookup(spark: SparkSession, path: str, name_header: str) -> DataFrame:
    """Read a lookup file as ``code`` and ``name``. Codes remain strings to preserve leading zeros, as in ``07``."""
    with _raise_on_missing_input(path):
        df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    _require_columns((CODE_HEADER, name_header), df.columns, path)
    return as_lookup(
        df,
        _resolve_column_name(CODE_HEADER, df.columns),
        _resolve_column_name(name_header, df.columns),
    )


def read_uniform_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``source_file`` and the required columns as strings from files that share a header.

    Uses Spark's built-in CSV reader with one task per file. If a file has a required column in a different
    position, or the reader cannot open it, the job fails rather than misreading or skipping the file.
    """
    files = [file for file in list_delivered_files(spark, folder) if file.size]
    if hidden_file := next((file for file in files if file.hidden), None):
        raise InputError(
            f"{hidden_file.location} cannot be read as part of a uniform feed"
        )
    reader = spark.read.options(
        **CSV_OPTIONS, recursiveFileLookup=True, enforceSchema=False, multiLine=True
    )
    with _raise_on_missing_input(folder), bulk_listing(spark):
        df = reader.csv([literal_path(file.location) for file in files])
    _require_columns(REQUIRED_COLUMNS, df.columns, folder)
    select_exprs = (
        f"`{_resolve_column_name(name, df.columns)}` AS {name}"
        for name in REQUIRED_COLUMNS
    )
    return df.selectExpr("_metadata.file_path AS source_file", *select_exprs)


def read_mixed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files as ``scan_mixed_flights`` does, but raise if a required column is missing from every file."""
    files = list_delivered_files(spark, folder)
    lines_df = read_file_lines(spark, files)
    matched_columns = array_intersect("header", lit(list(REQUIRED_COLUMNS)))
    # Fast path: one complete header is enough to pass validation, and the first line of any file usually is one.
    first_line_df = _read_text(
        spark, [file for file in files if file.size and not file.hidden][:1]
    ).limit(1)
    if (
        with_layout(first_line_df, col("value"))
        .filter(size(matched_columns) == len(REQUIRED_COLUMNS))
        .isEmpty()
    ):
        column_names_df = (
            lines_df.select("header")
            .distinct()
            .select(explode(matched_columns))
            .distinct()
        )
        _require_columns(
            REQUIRED_COLUMNS, [row[0] for row in column_names_df.collect()], folder
        )
    return parse_flight_records(lines_df, ["source_file"])


def scan_mixed_flights(
    spark: SparkSession, files: Sequence[ListedFile], keep: Materializer = snapshot
) -> DataFrame:
    """Read ``source_file`` and the required columns as strings, resolving columns from each file's own header."""
    return parse_flight_records(
        read_file_lines(spark, files, keep=keep), ["source_file"]
    )


def read_file_lines(
    spark: SparkSession,
    files: Sequence[ListedFile],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    keep: Materializer = snapshot,
) -> DataFrame:
    """Read files as lines (see ``operators.file_lines``), identifying each file by ``source_file`` and ``landed_at``.

    Small files are read whole in one pass, and large files in parallel splits. Both produce the same rows, with
    at least one row per file. ``keep`` materializes the intermediate tables that the result depends on.
    """
    non_empty_files = [file for file in files if file.size]
    small_files = [
        file
        for file in non_empty_files
        if not file.hidden and file.size <= max_whole_file_bytes
    ]
    large_files = [
        file
        for file in non_empty_files
        if not file.hidden and file.size > max_whole_file_bytes
    ]
    line_dfs = (
        [split_files(_read_whole_files(spark, small_files), _FILE_KEYS, "value")]
        if small_files
        else []
    )
    if large_files:
        line_dfs += _read_large_file_lines(spark, large_files, keep)
    if hidden_files := [file for file in non_empty_files if file.hidden]:
        line_dfs.append(
            assemble_lines(
                read_hidden_lines(files_to_dataframe(spark, hidden_files)),
                _FILE_KEYS,
                keep,
            )
        )
    if len(non_empty_files) < len(files) or not line_dfs:
        empty_files_df = files_to_dataframe(
            spark, [file for file in files if not file.size]
        )
        line_dfs.append(
            split_files(
                empty_files_df.withColumn("value", lit("")), _FILE_KEYS, "value"
            )
        )
    return reduce(DataFrame.unionByName, line_dfs)


def _read_whole_files(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Read one row per file. Without coalescing, Spark's 4 MB open cost yields a task and output file per 32 files."""
    num_tasks = math.ceil(
        sum(file.size + _OPEN_COST_BYTES for file in files) / _TASK_BYTES
    )
    return _read_text(spark, files, wholetext=True).coalesce(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    )


def _read_large_file_lines(
    spark: SparkSession, files: Sequence[ListedFile], keep: Materializer
) -> Iterator[DataFrame]:
    """Read large files as lines, after a first pass that finds headers and detects plain files without parsing.

    A file is plain if no line has unbalanced quotes and no other line could be a duplicate header. Its records
    are simply its non-header lines, so no shuffle is needed. Lines from all other files have to be sorted.
    """

    def read_numbered_lines(selected_files: Sequence[ListedFile]) -> DataFrame:
        line_columns = {
            "split": col("split_start"),
            "line_no": monotonically_increasing_id(),
            "line": col("value"),
        }
        return (
            _read_text(spark, selected_files, lineSep="\n")
            .withColumns(line_columns)
            .select(*_FILE_KEYS, *line_columns)
        )

    stripped_line = strip_trailing_cr(col("line"))
    headers_df = keep(_find_plain_file_headers(read_numbered_lines(files)))
    plain_paths = {
        unquote(row.source_file) for row in headers_df.select("source_file").collect()
    }
    if plain_paths:
        columns = (*_FILE_KEYS, "header", "positions")
        lines_df = read_numbered_lines(
            [file for file in files if file.location in plain_paths]
        ).withColumn("line", stripped_line)
        yield join_groups(lines_df, headers_df, _FILE_KEYS).filter(
            "line NOT IN ('', header_line)"
        ).select(*columns, "line")
        yield headers_df.select(*columns, lit(None).cast("string").alias("line"))
    if remaining_files := [file for file in files if file.location not in plain_paths]:
        yield assemble_lines(read_numbered_lines(remaining_files), _FILE_KEYS, keep)


def _find_plain_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``header_line`` and column layout of each plain file.

    The aggregation over all lines uses only numeric aggregates, because a string or struct would force a sort.
    """
    line = col("line")
    # Few records contain an underscore, so checking for one first avoids lowercasing most lines.
    is_header_like = line.contains("_") & lower(line).contains(REQUIRED_COLUMNS[0])
    split_stats_df = lines_df.groupBy(
        *_FILE_KEYS,
        "split",
        when(is_header_like, strip_trailing_cr(line)).alias("header_line"),
    ).agg(
        F.min(when(~line.isin("", "\r"), col("line_no"))).alias("line_no"),
        count("*").alias("lines"),
        count_if(count_quotes(line) % 2 == 1).alias("unbalanced"),
    )
    file_stats_df = split_stats_df.groupBy(*_FILE_KEYS).agg(
        expr(
            "min_by(header_line, if(line_no IS NULL, NULL, struct(split, line_no))) AS header_line"
        ),
        expr("sum(if(header_line IS NULL, 0, lines)) AS header_like"),
        F.sum("unbalanced").alias("unbalanced"),
    )
    plain_files_df = file_stats_df.filter(
        "header_line IS NOT NULL AND header_like = 1 AND unbalanced = 0"
    )
    return with_layout(
        plain_files_df.select(*_FILE_KEYS, "header_line"), col("header_line")
    )


def _read_text(
    spark: SparkSession, files: Sequence[ListedFile], **options
) -> DataFrame:
    with bulk_listing(spark):
        text_df = spark.read.text(
            [literal_path(file.location) for file in files],
            recursiveFileLookup=True,
            **options,
        )
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS split_start",
        "value",
    )


@contextmanager
def _raise_on_missing_input(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"no input at {path}") from error
        raise


def _require_columns(required: Iterable[str], header: Sequence[str], path: str) -> None:
    missing = [name for name in required if _resolve_column_name(name, header) is None]
    if missing:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")


def _resolve_column_name(name: str, header: Sequence[str]) -> str | None:
    return next((column for column in header if column.lower() == name.lower()), None)
