"""Character-level n-gram language model trained on a whole corpus.

The vocabulary is the lowercase letters plus one *separator* for any run of other characters. Each symbol is predicted
from the previous three, with Witten-Bell smoothing. An n-gram is packed into an integer with 16 bits per symbol.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, shiftrightunsigned

from airledger.llm.arrays import GOLDEN_RATIO_64, to_byte_buffers, lengths_to_offsets
from airledger.llm.frames import iter_blocks, stored, text_or_empty
from airledger.sources.scratch import Scratch

SEPARATOR = ord(" ")
# Letter lookup table for the Basic Multilingual Plane. Higher code points are clipped to the last entry, a non-letter.
IS_LETTER = np.strings.isalpha(np.arange(0x10000, dtype=np.uint32).view("U1"))

_NGRAM_ORDER = 4
_SYMBOL_BITS = 16
CONTEXT_BITS = _SYMBOL_BITS * (_NGRAM_ORDER - 1)
_CONTEXT_MASK = (1 << CONTEXT_BITS) - 1
_BASE_PROBABILITY = 1 / 256
# Greater than any valid packed n-gram.
_NGRAM_SENTINEL = (1 << _SYMBOL_BITS * _NGRAM_ORDER) - 1
# Number of hash bits used to index the n-gram cost cache. The whole cache takes 8 MB.
_SLOT_BITS = 19


def to_lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, append a newline, and return the code points and offsets."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "\n"
    )
    utf32_bytes = to_byte_buffers(terminated)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(terminated).to_numpy()
    )


class CharacterModel:
    """In-memory model that estimates the probability of a symbol given its context from n-gram counts."""

    def __init__(self, counts: dict[int, int]):
        self._counts = [Counter() for _ in range(_NGRAM_ORDER)]
        for ngram, count in counts.items():
            for order, order_counts in enumerate(self._counts, 1):
                order_counts[ngram & (1 << _SYMBOL_BITS * order) - 1] += count
        self._totals = [Counter() for _ in range(_NGRAM_ORDER)]
        self._followers = [Counter() for _ in range(_NGRAM_ORDER)]
        for order_counts, totals, followers in zip(
            self._counts, self._totals, self._followers
        ):
            for ngram, count in order_counts.items():
                totals[ngram >> _SYMBOL_BITS] += count
                followers[ngram >> _SYMBOL_BITS] += 1

    @classmethod
    def count(
        cls, docs: DataFrame, max_grams: int = 300_000
    ) -> "CharacterModel | CharacterTable":
        """Build a model from the n-gram counts of all texts.

        With more than ``max_grams`` distinct n-grams, the model is too large for a task and stays in a table.
        No n-grams are pruned, and both representations give the same probabilities.
        """
        partial_counts = docs.select(make_valid_utf8(text_or_empty())).mapInArrow(
            _count_ngrams, "gram BIGINT, count BIGINT"
        )
        scratch = Scratch(docs.sparkSession)
        ngram_counts = stored(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), scratch
        )
        if ngram_counts.count() > max_grams:
            return CharacterNgramTable(ngram_counts)
        with scratch:
            return cls(dict(ngram_counts.collect()))

    def step(self, context: int, symbol: int) -> tuple[int, float]:
        """Return the next context and the cost of ``symbol`` in nats. A repeated separator has zero cost."""
        next_context, ngram = advance_context(context, symbol)
        if ngram is None:
            return next_context, 0.0
        probability = _BASE_PROBABILITY
        for order, (order_counts, totals, followers) in enumerate(
            zip(self._counts, self._totals, self._followers), 1
        ):
            suffix = ngram & (1 << _SYMBOL_BITS * order) - 1
            if num_types := followers[suffix >> _SYMBOL_BITS]:
                probability = (order_counts[suffix] + num_types * probability) / (
                    totals[suffix >> _SYMBOL_BITS] + num_types
                )
        return next_context, -math.log(probability)

    def as_arrays(self) -> "CharacterArrays":
        """Return a copy of the model for vectorised n-gram scoring."""
        return CharacterArrays(self._counts, self._totals, self._followers)


class CharacterArrays:
    """Vectorised ``CharacterModel`` backed by sorted arrays, with bit-identical costs and a cache of recent n-grams."""

    def __init__(
        self, counts: list[Counter], totals: list[Counter], followers: list[Counter]
    ):
        self._levels = list(
            zip(map(_SortedCounts, counts), map(_SortedCounts, totals, followers))
        )
        self._grams = np.full(1 << _SLOT_BITS, _NGRAM_SENTINEL, np.uint64)
        self._costs = np.zeros(1 << _SLOT_BITS)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in nats of each n-gram's last symbol given its context. A repeated separator has zero cost."""
        slots = _hash_to_slots(ngrams)
        costs = self._costs[slots]
        cache_misses = np.flatnonzero(self._grams[slots] != ngrams)
        if len(cache_misses):
            new_ngrams, inverse_indices = np.unique_inverse(ngrams[cache_misses])
            new_costs = self._rate(new_ngrams)
            costs[cache_misses] = new_costs[inverse_indices]
            slots, first_indices = np.unique(
                _hash_to_slots(new_ngrams), return_index=True
            )
            self._grams[slots], self._costs[slots] = (
                new_ngrams[first_indices],
                new_costs[first_indices],
            )
        return costs

    def walk(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each context through its slice of ``symbols`` and return the final contexts and total costs."""
        contexts, total_costs, active = (
            contexts.copy(),
            np.zeros(len(contexts)),
            np.arange(len(contexts)),
        )
        for position in range(lengths.max(initial=0)):
            active = active[lengths[active] > position]
            ngrams = (
                contexts[active] << _SYMBOL_BITS | symbols[starts[active] + position]
            )
            total_costs[active] += self.costs(ngrams)
            contexts[active] = np.where(
                _ends_in_two_separators(ngrams),
                ngrams >> _SYMBOL_BITS,
                ngrams & _CONTEXT_MASK,
            )
        return contexts, total_costs

    def _rate(self, ngrams: np.ndarray) -> np.ndarray:
        probabilities = np.full(len(ngrams), _BASE_PROBABILITY)
        for order, (suffix_counts, context_stats) in enumerate(self._levels, 1):
            suffixes = ngrams & (1 << _SYMBOL_BITS * order) - 1
            (counts,), (totals, num_types) = (
                suffix_counts[suffixes],
                context_stats[suffixes >> _SYMBOL_BITS],
            )
            np.divide(
                counts + num_types * probabilities,
                totals + num_types,
                out=probabilities,
                where=num_types > 0,
            )
        # Use math.log: np.log may differ in the last bit, which would change tie-breaking between candidate decodings.
        return np.where(
            _ends_in_two_separators(ngrams),
            0.0,
            -np.fromiter(map(math.log, probabilities.tolist()), float),
        )


class _SortedCounts:
    """Vectorised lookup over counters that share the same keys."""

    def __init__(self, *counters: Counter):
        self._keys = np.sort(np.array([*counters[0], _NGRAM_SENTINEL], np.uint64))
        self._counts = [
            np.array([counter[key] for key in self._keys.tolist()], float)
            for counter in counters
        ]

    def __getitem__(self, keys: np.ndarray) -> list[np.ndarray]:
        indices = self._keys.searchsorted(keys)
        found = self._keys[indices] == keys
        return [counts[indices] * found for counts in self._counts]


class CharacterNgramTable:
    """Distributed ``CharacterModel`` backed by a (``gram``, ``count``) table of any size and queried with joins."""

    def __init__(self, counts: DataFrame):
        self._counts = counts

    def chances(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``gram``, seen or unseen, with the conditional probability of its last symbol as ``chance``."""
        scored = ngrams.select("gram", lit(_BASE_PROBABILITY).alias("chance"))
        context = shiftrightunsigned("ending", _SYMBOL_BITS).alias("context")
        smoothed = expr(
            "coalesce((coalesce(seen, 0) + kinds * chance) / (total + kinds), chance) AS chance"
        )
        for order in range(1, _NGRAM_ORDER + 1):
            suffix = (
                col("gram")
                .bitwiseAND(
                    (1 << _SYMBOL_BITS * order) - 1 if order < _NGRAM_ORDER else -1
                )
                .alias("ending")
            )
            suffix_counts = self._counts.groupBy(suffix).agg(
                F.sum("count").alias("seen")
            )
            context_stats = suffix_counts.groupBy(context).agg(
                F.sum("seen").alias("total"), F.count("*").alias("kinds")
            )
            keyed = scored.select("*", suffix).select("*", context)
            scored = (
                keyed.join(suffix_counts, "ending", "left")
                .join(context_stats, "context", "left")
                .select("gram", smoothed)
            )
        return scored


def advance_context(context: int, symbol: int) -> tuple[int, int | None]:
    """Return the next context and the n-gram ending in ``symbol``. The n-gram is None for a repeated separator."""
    if symbol == SEPARATOR == context & (1 << _SYMBOL_BITS) - 1:
        return context, None
    ngram = context << _SYMBOL_BITS | symbol
    return ngram & _CONTEXT_MASK, ngram


def _hash_to_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(np.int64)


def _ends_in_two_separators(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & (1 << 2 * _SYMBOL_BITS) - 1 == SEPARATOR << _SYMBOL_BITS | SEPARATOR


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, 0, 4 << 20):
        code_points, _ = to_lower_code_points(block.column(0))
        is_letter = IS_LETTER.take(code_points, mode="clip")
        symbols = np.where(is_letter, code_points, SEPARATOR)[
            is_letter | np.roll(is_letter, 1)
        ].astype(">u2")
        symbols = np.concatenate(
            [np.array([0, 0, SEPARATOR], ">u2"), symbols], dtype=">u2"
        )
        ngrams = np.ndarray(
            len(symbols) - _NGRAM_ORDER + 1, ">i8", symbols, strides=(2,)
        ).astype(np.int64)
        yield pa.record_batch(
            list(np.unique(ngrams, return_counts=True)), names=["gram", "count"]
        )
