"""Vectorized tokenization and word hashing for a block of texts, without allocating a string per word."""

from typing import NamedTuple

import numpy as np

from airledger.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


class Spans(NamedTuple):
    """Byte ranges within a block. The spans at ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Return the bytes with ASCII letters lowercased."""
    return data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in ``mask``, split at text boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    return Spans(starts, ends - starts, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents. Spans must be non-empty."""
    view = sliding_uint64_view(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix64(
            mix64(view[positions] >> excess_bits)
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(np.ones(len(long_idx), np.int64), n_extra)
        tail_hashes = hash_chunks(
            np.repeat(starts[long_idx], n_extra) + offsets,
            np.repeat(lengths[long_idx], n_extra) - offsets,
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_extra)[:-1]
        )
    return hashes


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, and their offsets.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    total = padded_offsets[-1]
    padded = np.zeros(total + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    combined = padded[:total]
    for shift in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + padded[shift : shift + total]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        combined[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each text, and their offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    distinct_idx = np.flatnonzero(is_first)
    return values[distinct_idx], np.searchsorted(distinct_idx, offsets)
