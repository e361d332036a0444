"""Read and write WARC archives with payload deduplication.

A *capture* has ``page_id``, ``url``, ``fetched_at``, and the binary columns ``http_head`` and ``payload``. Among
captures with the same payload, one is written as a response and the rest as revisit records that refer to it. This
choice shuffles only the headers, keyed by payload digest. To deduplicate existing archives, chain the three steps:
``write_archives(resolve_revisits(read_archives(spark, old)), new)``.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    format_string,
    length,
    lit,
    lpad,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    timestamp_add,
    to_json,
    translate,
    unix_micros,
    upper,
    when,
)

from airledger.llm.frames import (
    BLOCK_BYTES,
    attach,
    iter_blocks,
    let,
    stored,
    temp_column_name,
)
from airledger.llm.warc_format import (
    compress_record,
    join_response,
    parse_records,
    split_response,
)
from airledger.operators.joins import join_groups
from airledger.sources.scratch import Scratch
from airledger.sources.storage import Folder, literal_path

# The standard WARC profile URI for identical-payload revisits, and the fallback for captures with no HTTP head.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)

_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of a payload in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def write_archives(
    captures: DataFrame, location: str, min_bytes: int = 0, archive_bytes: int = 8 << 20
) -> None:
    """Write ``.warc.gz`` files of about ``archive_bytes``, with regenerated headers, to the new directory ``location``.

    Among duplicate payloads of at least ``min_bytes``, the capture with the largest ``page_id`` becomes the response
    (nulls sort first). Smaller payloads and SHA-1 collisions are always written as responses.
    A null payload is written as empty, a null timestamp as the Unix epoch, and a null URL or ID omits its header.
    Invalid header characters are percent-encoded, and each HTTP head is normalized to end at its only blank line.
    Identical rows produce identical records.
    """
    prepared = _with_warc_headers(captures)
    with Scratch(captures.sparkSession) as scratch:
        headers = stored(
            prepared.filter(length("payload") >= min_bytes).drop(
                "http_head", "payload"
            ),
            scratch,
        )
        originals = headers.groupBy("digest").agg(
            F.max(struct("page_id", "record_id", "url", "date")).alias("original"),
            (F.min("strong_digest") == F.max("strong_digest")).alias("same_payload"),
        )
        resolved = join_groups(headers, originals.filter("same_payload"), ["digest"])
        revisits = (
            resolved.filter("record_id != original.record_id")
            .select("record_id", "original")
            .distinct()
        )
        records = _build_records(attach(prepared, revisits, ["record_id"]))
        archives = records.mapInArrow(
            lambda batches: _serialize_archives(batches, archive_bytes),
            "archive BINARY",
        )
        # The text writer passes bytes through unchanged and provides Spark's commit protocol on any storage backend.
        archives.select(col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(location, lineSep="\0")
    folder = Folder(captures.sparkSession, location)
    for name in folder.names("part-*.txt"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the response and revisit records from the ``.warc`` and ``.warc.gz`` files under ``location``.

    Returns the capture columns (``payload`` is null for revisits) plus ``record_type``, ``record_id``,
    ``refers_to_id`` and ``payload_digest``. Response digests are recomputed from the payload. A corrupt archive
    fails the job with its path in the error. Each archive is read by a single task and is limited to 2 GB.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(literal_path(location)).select("path", "content")
    records = files.mapInArrow(
        _parse_archives, "headers MAP<STRING, STRING>, http_head BINARY, payload BINARY"
    )
    get_header = col("headers").getItem
    header_digest = upper(substring_index(get_header("warc-payload-digest"), ":", -1))
    return records.select(
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-date").try_cast("timestamp").alias("fetched_at"),
        "http_head",
        "payload",
        get_header("warc-type").alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-refers-to").alias("refers_to_id"),
        coalesce(payload_digest(col("payload")), header_digest).alias("payload_digest"),
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return record headers with ``payload_bytes`` and, for revisits, the response's ``page_id`` as ``refers_to``.

    Both columns are null for a revisit with no matching response in ``records``. Payloads are not shuffled.
    """
    with_sizes = records.withColumn("payload_bytes", length("payload").cast("long"))
    headers = stored(with_sizes.drop("http_head", "payload", "refers_to"))
    is_response = col("record_type") == "response"
    latest = F.max(struct("page_id", "payload_bytes")).alias(
        temp_col := temp_column_name()
    )
    originals = headers.filter(is_response).groupBy("payload_digest").agg(latest)
    resolved_cols = {
        "payload_bytes": coalesce("payload_bytes", col(temp_col).payload_bytes),
        "refers_to": when(~is_response, col(temp_col).page_id),
    }
    return (
        join_groups(headers, originals, ["payload_digest"], "left")
        .withColumns(resolved_cols)
        .drop(temp_col)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records with each revisit's ``payload`` filled in from a response with the same digest.

    Only revisited payloads are shuffled. A revisit with no matching response fails the job with its ID in the error,
    since it would otherwise look like an empty page. Use ``index_records`` to find all such revisits.
    """
    responses, revisits = (
        records.filter(col("record_type") == kind) for kind in ("response", "revisit")
    )
    revisits = stored(revisits.drop("payload"))
    referenced = join_groups(
        responses,
        stored(revisits.select("payload_digest").distinct()),
        ["payload_digest"],
        "semi",
    )
    payloads = referenced.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    missing_response_error = raise_error(
        format_string("no response for the revisit %s", "record_id")
    )
    resolved = join_groups(revisits, payloads, ["payload_digest"], "left").withColumn(
        "payload", coalesce("payload", missing_response_error)
    )
    return responses.unionByName(resolved)


def _with_warc_headers(captures: DataFrame) -> DataFrame:
    """Derive each capture's headers deterministically from its content, so task retries write the same records."""
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    micros = coalesce(unix_micros(col("fetched_at").cast("timestamp")), lit(0))
    utc_timestamp = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    date = concat(replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z"))
    normalized = captures.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        date.alias("date"),
        coalesce(col("http_head").cast("binary"), lit(_DEFAULT_HTTP_HEAD)).alias(
            "http_head"
        ),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
        sha2(payload, 256).alias("strong_digest"),
    )
    record_hash = sha2(
        to_json(struct("page_id", "url", "date", "http_head", "strong_digest")), 256
    )
    record_id = regexp_replace(
        record_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return normalized.withColumn("record_id", record_id)


def _build_records(captures: DataFrame) -> DataFrame:
    original = col("original")
    is_revisit = original.isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": make_valid_utf8("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": make_valid_utf8(original.url),
        "WARC-Refers-To-Date": original.date,
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http;msgtype=response"),
    }
    payload = when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload")
    return captures.select(
        *(value.alias(name) for name, value in headers.items()), "http_head", payload
    )


def _serialize_archives(
    batches: Iterable[pa.RecordBatch], archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    def finalize_archive(archive: bytearray) -> pa.RecordBatch:
        # The writer appends a NUL byte, so strip the one that ends the last gzip member. A member holding
        # 16 MB or more does not end in NUL, so add an empty member first.
        terminated = archive + gzip.compress(b"", mtime=0) if archive[-1] else archive
        return pa.record_batch(
            {"archive": pa.array([bytes(terminated[:-1])], pa.binary())}
        )

    archive = bytearray()
    for rows in iter_blocks(batches, "payload"):
        for headers in rows.to_pylist():
            block = join_response(headers.pop("http_head"), headers.pop("payload"))
            archive += compress_record(headers, block)
            if len(archive) >= archive_bytes:
                yield finalize_archive(archive)
                archive = bytearray()
    if archive:
        yield finalize_archive(archive)


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for headers, block in parse_records(content.as_py()):
                    if (kind := headers.get("warc-type")) in ("response", "revisit"):
                        head, payload = split_response(headers, block)
                        rows.append(
                            {
                                "headers": headers,
                                "http_head": head,
                                "payload": payload if kind == "response" else None,
                            }
                        )
                        buffered_bytes += len(block) + sum(map(len, headers.values()))
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
