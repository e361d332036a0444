"""Deduplicate repeated passages using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A single task cannot sort the suffixes of a whole corpus, so
they are partitioned by their window's *anchor* (minimizer), the smallest hash among its short substrings. Equal
windows have the same anchor, so each partition is sorted independently without missing duplicates. Adjacent
windows usually share an anchor too, and are shuffled together as one *piece* of text.

1. Shuffle only the anchors first. Text with a unique anchor cannot be a duplicate, and is not sorted.
2. Extract the remaining pieces and deduplicate them before the shuffle, keeping the earliest occurrence.
3. Re-split pieces with a hot anchor using longer anchors, and finally whole windows, to reduce skew.
4. Build a suffix array per bucket of anchors, and find equal windows from adjacent longest common prefixes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    run_start_mask,
    sliding_uint64_view,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from airledger.llm.frames import attach, iter_blocks, let, stored, text_or_empty
from airledger.llm.repeats import find_duplicate_key_records
from airledger.llm.suffix_arrays import SuffixArray
from airledger.llm.words import find_runs
from airledger.operators.joins import join_groups
from airledger.operators.sizing import repartition_across_cores, get_parallelism
from airledger.sources.scratch import Scratch

# Windows per segment. Splitting long texts into segments bounds the size of every derived row and array.
_SEGMENT_BYTES = 1 << 16
# An anchor is hot if its pieces would fill more than 1 / _ANCHORS_PER_BUCKET of a bucket.
_ANCHORS_PER_BUCKET = 8
_ANCHOR_DTYPE = np.dtype(
    [
        ("key", np.int64),
        ("doc_id", np.int64),
        ("start", np.int32),
        ("windows", np.int32),
    ]
)
_PIECE_SCHEMA = "key BIGINT, bytes BINARY, doc_id BIGINT, start INT"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, bucket_pieces: int = 4000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Matches may
    overlap but never cross documents. Appends ``removed_spans``, the maximal removed ranges as byte offsets
    (``start``, exclusive ``end``), and ``kept_bytes``, which is binary because a span may split a character.

    Null text counts as empty. Rows with the same ``doc_id`` count as one document, so they are not deduplicated
    against each other and get the same spans. Rows with a null id are ignored and keep their full text.
    ``bucket_pieces`` controls the size of the suffix arrays and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_sizes = sorted({-(-min_bytes // 4), min_bytes - min_bytes // 8, min_bytes})
    segments = _split_into_segments(docs, min_bytes)
    with Scratch(docs.sparkSession) as scratch:
        candidates = stored(
            _find_candidates(segments, min_bytes, anchor_sizes[0]), scratch
        )
        pieces = stored(
            _deduplicate_pieces(_extract_pieces(segments, candidates, min_bytes)),
            scratch,
        )
        pieces = _split_hot_anchors(
            pieces,
            min_bytes,
            anchor_sizes[1:],
            -(-bucket_pieces // _ANCHORS_PER_BUCKET),
            scratch,
        )
        originals = _find_original_windows(pieces, min_bytes, bucket_pieces)
        spans = stored(
            _find_duplicate_spans(
                candidates.select("doc_id", inline("pieces")), originals, min_bytes
            )
        )
    with_spans = attach(docs, spans, ["doc_id"]).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return with_spans.withColumn(
        "kept_bytes",
        _remove_spans(text_or_empty().cast("binary"), col("removed_spans")),
    )


def _split_into_segments(docs: DataFrame, window: int) -> DataFrame:
    def split_text(text: Column) -> Column:
        starts = sequence(lit(0), length(text) - window, lit(_SEGMENT_BYTES))
        size = lit(_SEGMENT_BYTES + window - 1)
        return transform(
            starts,
            lambda pos: struct(
                pos.alias("start"), text.substr(pos + 1, size).alias("bytes")
            ),
        )

    eligible_docs = docs.filter(
        col("doc_id").isNotNull() & (octet_length(text_or_empty()) >= window)
    )
    return eligible_docs.select(
        col("doc_id").cast("long"),
        inline(let(text_or_empty().cast("binary"), split_text)),
    )


def _find_candidates(segments: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return, for each segment, the positions of the ``pieces`` whose anchor occurs more than once."""

    def iter_anchor_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _split_by_anchor(block, window, anchor)[0]
            for block in iter_blocks(batches, "bytes", _SEGMENT_BYTES)
        )

    total_bytes = segments.agg(F.sum(length("bytes"))).first()[0] or 0
    repeated = find_duplicate_key_records(
        segments,
        iter_anchor_records,
        _ANCHOR_DTYPE,
        expected=2 * total_bytes // (window - anchor + 2),
    )
    with_segment = repeated.withColumn(
        "stretch", col("start") - col("start") % _SEGMENT_BYTES
    )
    # A bucket rarely holds two pieces of the same segment, so map-side aggregation would not help.
    by_segment = with_segment.repartition("doc_id", "stretch").groupBy(
        "doc_id", "stretch"
    )
    return by_segment.agg(
        collect_set(struct("key", "start", "windows")).alias("pieces")
    )


def _extract_pieces(
    segments: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    joined = segments.withColumnRenamed("start", "stretch").join(
        candidates.hint("shuffle_hash"), ["doc_id", "stretch"]
    )

    def with_bytes(text: Column, piece: Column) -> Column:
        return piece.withField(
            "bytes",
            text.substr(piece.start - col("stretch") + 1, piece.windows + window - 1),
        )

    pieces = let(
        col("bytes"),
        lambda text: transform("pieces", lambda piece: with_bytes(text, piece)),
    )
    return joined.select("doc_id", inline(pieces)).filter(length("bytes") >= window)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    earliest = pieces.groupBy("key", "bytes").agg(
        F.min(struct("doc_id", "start")).alias("place")
    )
    return earliest.select("key", "bytes", "place.*")


def _split_hot_anchors(
    pieces: DataFrame,
    window: int,
    anchor_sizes: list[int],
    max_pieces: int,
    scratch: Scratch,
) -> DataFrame:
    """Re-split pieces so that at most ``max_pieces`` share an anchor, while covering the same windows."""
    if not anchor_sizes:
        return pieces
    hot_keys = stored(
        pieces.groupBy("key").count().filter(col("count") > max_pieces), scratch
    )
    if hot_keys.isEmpty():
        return pieces
    resplit = partial(_resplit_pieces, window=window, anchor=anchor_sizes[0])
    split_pieces = stored(
        _deduplicate_pieces(
            join_groups(pieces, hot_keys, ["key"], "semi").mapInArrow(
                resplit, _PIECE_SCHEMA
            )
        ),
        scratch,
    )
    other_pieces = join_groups(pieces, hot_keys, ["key"], "anti")
    return other_pieces.unionByName(
        _split_hot_anchors(split_pieces, window, anchor_sizes[1:], max_pieces, scratch)
    )


def _find_original_windows(
    pieces: DataFrame, window: int, bucket_pieces: int
) -> DataFrame:
    """Return the runs of windows that are the first occurrence of their content."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _find_first_occurrences(bucket, window)

    n_buckets = max(
        pieces.count() // bucket_pieces, 4 * get_parallelism(pieces.sparkSession)
    )
    bucketed = repartition_across_cores(
        pieces.withColumn("bucket", pmod(xxhash64("key"), lit(n_buckets))), "bucket"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        process_bucket, "doc_id BIGINT, start BIGINT, windows BIGINT"
    )


def _find_duplicate_spans(
    candidates: DataFrame, originals: DataFrame, window: int
) -> DataFrame:
    """Return, for each document, the byte spans covered by candidate windows that are not first occurrences.

    Endpoints shared by two runs cancel out; the remaining ones alternate between duplicate run starts and ends.
    """
    runs = candidates.select(*originals.columns).union(originals)
    endpoints = runs.select(
        "doc_id", explode(array("start", col("start") + col("windows"))).alias("at")
    )
    boundaries = endpoints.groupBy("doc_id", "at").count().filter(col("count") % 2 == 1)

    def merge_overlaps(offsets: Column) -> Column:
        def is_gap_boundary(offset: Column, index: Column) -> Column:
            has_gap = when(index % 2 == 0, get(offsets, index - 1) < offset).otherwise(
                offset < get(offsets, index + 1)
            )
            return coalesce(has_gap, lit(True))

        return F.filter(offsets, is_gap_boundary)

    def to_spans(offsets: Column) -> Column:
        start_indices = sequence(lit(0), F.size(offsets) - 1, lit(2))
        return transform(
            start_indices,
            lambda i: struct(offsets[i].alias("start"), offsets[i + 1].alias("end")),
        )

    byte_offsets = transform(
        sort_array(collect_list("at")),
        lambda pos, index: pos + index % 2 * (window - 1),
    )
    return boundaries.groupBy("doc_id").agg(
        let(let(byte_offsets, merge_overlaps), to_spans).alias("removed_spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_between_spans(full_text: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(full_text).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: full_text.substr(start + 1, end - start).cast("string"),
        )

    return array_join(let(text, slice_between_spans), "").cast("binary")


def _split_by_anchor(
    block: pa.RecordBatch, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a record for each run of windows sharing an anchor position, and each run's offset in the block.

    Hash ties go to the leftmost position. Equal windows therefore have their anchor at the same relative
    offset, and all windows within a run are distinct.
    """
    data, offsets = to_byte_buffers(block["bytes"])
    words = sliding_uint64_view(data, anchor) >> np.uint64(8 * max(8 - anchor, 0))
    hashes = np.zeros(len(data), np.uint64)
    for word_offset in (*range(0, anchor - 8, 8), max(anchor - 8, 0)):
        hashes = (
            (hashes >> 29) ^ hashes ^ words[word_offset : word_offset + len(data)]
        ) * GOLDEN_RATIO_64

    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = (hashes & ~position_mask) | np.arange(len(data), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - anchor + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_run_start = run_start_mask(minimizers)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(minimizers)), offsets[rows + 1] - window + 1
        )
        - starts
    )
    starts, rows, window_counts = (
        values[window_counts > 0] for values in (starts, rows, window_counts)
    )

    records = np.empty(len(starts), _ANCHOR_DTYPE)
    records["key"] = hashes[minimizers[starts] & position_mask].view(np.int64)
    records["doc_id"] = block["doc_id"].to_numpy()[rows]
    records["start"] = block["start"].to_numpy()[rows] + starts - offsets[rows]
    records["windows"] = window_counts
    return records, starts


def _resplit_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "bytes", _SEGMENT_BYTES // 4):
        records, starts = _split_by_anchor(block, window, anchor)
        sizes = records["windows"] + window - 1
        piece_bytes = to_binary_array(
            to_byte_buffers(block["bytes"])[0][concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "key": records["key"],
                "bytes": piece_bytes,
                "doc_id": records["doc_id"],
                "start": records["start"],
            }
        )


def _find_first_occurrences(pieces: pa.Table, window: int) -> pa.Table:
    """Build a suffix array for one bucket and keep the earliest occurrence of each distinct window."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = to_byte_buffers(pieces["bytes"].combine_chunks())
    sizes = np.diff(offsets)
    is_first = np.zeros(len(data), bool)
    is_first[concat_ranges(offsets[:-1], sizes - window + 1)] = True

    # A piece with a unique anchor cannot match any other, so leave it out of the suffix array.
    _, anchor_ids, counts = np.unique(
        pieces["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    candidate_positions = np.flatnonzero(np.repeat(counts[anchor_ids] > 1, sizes))
    if len(candidate_positions):
        suffixes = SuffixArray(data[candidate_positions], window)
        sorted_windows = suffixes.order[is_first[candidate_positions][suffixes.order]]
        group_starts = np.flatnonzero(suffixes.common_prefixes(sorted_windows) < window)
        is_first[candidate_positions] = False
        is_first[
            candidate_positions[np.minimum.reduceat(sorted_windows, group_starts)]
        ] = True

    runs = find_runs(is_first, offsets)
    runs_per_piece = np.diff(runs.offsets)
    starts = runs.starts + np.repeat(
        pieces["start"].to_numpy() - offsets[:-1], runs_per_piece
    )
    doc_ids = np.repeat(pieces["doc_id"].to_numpy(), runs_per_piece)
    return pa.table({"doc_id": doc_ids, "start": starts, "windows": runs.lengths})
