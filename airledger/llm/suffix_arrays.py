"""Suffix array construction for a block of bytes, using the two-stage sort of Itoh and Tanaka (1999).

Suffixes are sorted by at least their first ``depth`` bytes, treating the block as zero-padded.
"""

import numpy as np

from airledger.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)


class SuffixArray:
    """Suffix array of a byte block. ``order`` holds the suffix start positions in lexicographic order."""

    def __init__(self, data: np.ndarray, depth: int):
        self._depth = depth
        self._words = sliding_uint64_view(data, depth + 1).astype(np.uint64)
        terminated = np.append(data, np.uint8(0))
        s_type_mask = _is_s_type(terminated)
        order = _induced_sort(
            terminated, self._sort_directly(np.flatnonzero(s_type_mask))
        )
        self.order = order[order < len(data)]

    def common_prefixes(self, positions: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix and the previous one, capped at ``depth``."""
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(1, len(positions))
        byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
        for offset in range(0, self._depth, 8):
            difference = (
                self._words[positions[active] + offset]
                ^ self._words[positions[active - 1] + offset]
            )
            lengths[active] += 8 - np.searchsorted(
                byte_limits, difference, side="right"
            )
            active = active[difference == 0]
        return np.minimum(lengths, self._depth)

    def occurrences(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search ``order`` for the start and end of the range of suffixes that begin with each pattern.

        Each pattern is a row of 8-byte words, padded with 0 bits in ``lower_bounds`` and 1 bits in ``upper_bounds``.
        """
        first_words = self._words[self.order]
        starts = np.searchsorted(first_words, lower_bounds[:, 0], side="left")
        ends = np.searchsorted(first_words, upper_bounds[:, 0], side="right")
        for word_idx in range(1, lower_bounds.shape[1]):
            active = np.flatnonzero((lengths > 8 * word_idx) & (starts < ends))
            search_args = starts[active], ends[active], 8 * word_idx
            starts[active] = self._bisect(
                *search_args, lower_bounds[active, word_idx], np.less
            )
            ends[active] = self._bisect(
                *search_args, upper_bounds[active, word_idx], np.less_equal
            )
        return starts, ends

    def _bisect(
        self,
        low: np.ndarray,
        high: np.ndarray,
        offset: int,
        words: np.ndarray,
        cmp: np.ufunc,
    ) -> np.ndarray:
        while (active := low < high).any():
            middle = (low + high) // 2
            go_right = active & cmp(
                self._words[self.order.take(middle, mode="clip") + offset], words
            )
            low = np.where(go_right, middle + 1, low)
            high = np.where(go_right, high, middle)
        return low

    def _sort_directly(self, positions: np.ndarray) -> np.ndarray:
        """Stage one: radix sort the suffixes eight bytes at a time, refining only the ties on each pass."""
        order = positions[np.argsort(self._words[positions])]
        slots = np.arange(len(order))
        is_group_start = run_start_mask(self._words[order])
        for offset in range(8, self._depth, 8):
            tied = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            if not len(tied):
                break
            slots = slots[tied]
            is_group_start = is_group_start[tied]
            words = self._words[order[slots] + offset]
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[
                group_ids[1:][(words[1:] < words[:-1]) & ~is_group_start[1:]]
            ] = True
            unsorted_idx = np.flatnonzero(needs_sort[group_ids])
            by_word = unsorted_idx[np.argsort(words[unsorted_idx])]
            sorted_idx = by_word[stable_argsort(group_ids[by_word])]
            order[slots[unsorted_idx]], words[unsorted_idx] = (
                order[slots[sorted_idx]],
                words[sorted_idx],
            )
            is_group_start |= run_start_mask(words)
        return order


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which sort before the next suffix. Trailing zeros count as S-type."""
    starts = np.flatnonzero(run_start_mask(data))
    values = data[starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], True), np.diff(starts, append=len(data))
    )


def _induced_sort(data: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Stage two: induce the order of the L-type suffixes from the sorted ``s_suffixes``, without comparing them.

    Within each first-byte bucket, L-type suffixes come first, ordered by their successors. Those successors
    sort earlier, so a single left-to-right scan of the buckets places each one before it is needed.
    """
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bounds[1:] - s_counts, s_counts)] = s_suffixes
    heads = bounds[:-1].copy()
    prev_bytes = np.roll(data, 1)
    run_starts = np.flatnonzero(run_start_mask(data))
    for byte in np.flatnonzero(np.diff(bounds)).tolist():
        # Runs of this byte induce into the current bucket, so append their suffixes by distance from the run's end.
        placed = order[bounds[byte] : heads[byte]]
        run_ends = placed[prev_bytes[placed] == byte]
        lengths = run_ends - run_starts[np.searchsorted(run_starts, run_ends) - 1]
        steps = concat_ranges(np.ones_like(lengths), lengths)
        order[heads[byte] : heads[byte] + len(steps)] = (
            np.repeat(run_ends, lengths) - steps
        )[stable_argsort(steps)]
        bucket = order[bounds[byte] : bounds[byte + 1]]
        l_suffixes = bucket[prev_bytes[bucket] > byte] - 1
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(heads, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        heads += counts
    return order
