"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or repetition.

Each character in a suspect span can be kept, replaced with a lookalike letter, or deleted. These candidates
form a lattice, and the Viterbi algorithm finds the path that minimises the channel cost plus the cost of the
decoded text under a character language model. Text outside suspect spans has only one path.
"""

import functools
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    make_valid_utf8,
    map_from_entries,
    sha2,
    struct,
    unhex,
)

from airledger.llm.arrays import lengths_to_offsets, slice_by_size, concat_ranges
from airledger.llm.characters import (
    SEPARATOR,
    IS_LETTER,
    CharacterModel,
    CharacterNgramTable,
    advance_context,
    to_lower_code_points,
)
from airledger.llm.frames import (
    append_computed_columns,
    attach,
    stored,
    text_or_empty,
    temp_column_name,
)
from airledger.llm.lattices import find_best_paths
from airledger.llm.words import find_runs
from airledger.sources.scratch import Scratch

# Leetspeak characters and the letters they commonly replace. An asterisk masks a vowel.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
}
# Lookalikes that are treated as ordinary punctuation at the end of a word.
_TRAILING_PUNCTUATION = "!|*"
# Characters inserted between letters to space out a word.
_SEPARATORS = " .-_*/~·"
_SEPARATOR_RUN_PATTERN = re.compile(f"[{re.escape(_SEPARATORS)}]+")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{3,}")
# Matches a whole alphabetic word with no tripled letter, a run of letters with no adjacent repeats, or one character.
_SPAN_PART_PATTERN = re.compile(
    rf"(?<![^ ])(?:([^\W\d_])(?!\1\1))++(?=\.? |[{_TRAILING_PUNCTUATION}]*$)|(?P<letters>(?:([^\W\d_])(?<!\3\3))+)|."
)
# Adjacent tokens up to this length may be fragments of a single word.
_MAX_FRAGMENT_LENGTH = 4
# Zero-width characters: soft hyphen, zero-width space, non-joiner and joiner, and word joiner.
_INVISIBLE_CHARS = "­​‌‍⁠"

# Channel costs in nats for replacing a lookalike with a letter, keeping a lookalike inside a word,
# deleting a separator, and deleting the second of two equal characters. Deleting further repeats has zero cost.
_SUBSTITUTION = 1.0
_LITERAL_SIGN = 8.0
_SPACING = 0.5
_REPETITION = 2.0
# Cost of deleting a space next to a multi-character fragment, where most spaces are intentional.
_SPLIT_PENALTY = 6.0
# Prune paths whose cost exceeds the best by more than this.
_BEAM_THRESHOLD = 25.0
# A span has many more n-grams than bytes, so n-grams are extracted and scored in small blocks.
_SPAN_BLOCK_BYTES = 1 << 15
# Maximum span length for vectorised decoding, and approximate characters per batch. Longer spans are too rare to
# fill a batch and are faster to decode individually. The result is the same either way.
_SHORT_SPAN, _BATCH_CHARACTERS = 64, 1 << 13


class Deobfuscator:
    """Deobfuscates blocks of texts. Each task's copy keeps an LRU cache of decoded long spans."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._arrays = model.as_arrays()
        step = functools.lru_cache(1 << 17)(model.step)
        walk = functools.lru_cache(1 << 15)(functools.partial(_score_output, step))
        self.decode = functools.lru_cache(1 << 16)(
            functools.partial(_viterbi_decode, walk)
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each suspect span with its most likely decoding."""
        code_points, offsets = to_lower_code_points(texts)
        starts, ends = _find_suspect_spans(code_points, offsets)
        plain_indices = np.flatnonzero(_is_plain_words(code_points, starts, ends))
        skip_indices = plain_indices[
            self._surely_apart(code_points, starts[plain_indices], ends[plain_indices])
        ]
        split_texts = list(
            _split_at_boundaries(
                code_points,
                offsets,
                np.delete(starts, skip_indices),
                np.delete(ends, skip_indices),
            )
        )
        return _apply_corrections(
            split_texts,
            itertools.repeat(
                self._decode_all(
                    {span for parts in split_texts for span in parts[1::2]}
                )
            ),
        )

    def _decode_all(self, spans: set[str]) -> dict[str, str]:
        decoded = {span: self.decode(span) for span in spans if len(span) > _SHORT_SPAN}
        short_spans = sorted(spans.difference(decoded), key=len)
        for batch in slice_by_size(
            np.fromiter(map(len, short_spans), np.int64), _BATCH_CHARACTERS
        ):
            decoded.update(
                zip(
                    short_spans[batch],
                    find_best_paths(
                        map(readings, short_spans[batch]), self._arrays, _BEAM_THRESHOLD
                    ),
                )
            )
        return decoded

    def _surely_apart(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the plain-word spans that are guaranteed to decode unchanged.

        This holds if deleting any one space costs more than it saves, regardless of which earlier spaces are deleted.
        """
        # Wrap each span in separators and prefix it with two zeros for the empty context.
        lengths = ends - starts
        offsets = lengths_to_offsets(lengths + 4)
        padded = np.zeros(offsets[-1] + 1, np.uint16)
        padded[concat_ranges(offsets[:-1] + 3, lengths)] = code_points[
            concat_ranges(starts, lengths)
        ]
        padded[offsets[:-1] + 2] = padded[offsets[1:] - 1] = SEPARATOR
        symbols = padded[padded != ord(".")]
        is_inner_space = (
            (symbols == SEPARATOR)
            & (np.roll(symbols, 1) > 0)
            & (np.roll(symbols, -1) > 0)
        )
        inner_spaces = np.flatnonzero(is_inner_space)
        cases = []
        for second, second_valid in (
            (inner_spaces - 2, is_inner_space[inner_spaces]),
            (inner_spaces - 3, is_inner_space[inner_spaces - 2]),
        ):
            for first, both_valid in (
                (second - 1, second_valid),
                (second - 2, second_valid & is_inner_space[second - 1]),
            ):
                cases.append(
                    np.column_stack(
                        [
                            first,
                            second,
                            *(inner_spaces + shift for shift in range(-1, 4)),
                        ]
                    )[both_valid]
                )
        positions = np.concatenate(cases)
        # Three symbols on each side of a space form four n-grams with the space and three without it.
        neighbourhoods = symbols[positions]
        spaces = positions[:, 3]
        windows = [
            sliding_window_view(candidate, 4, axis=1)
            for candidate in (neighbourhoods, np.delete(neighbourhoods, 3, axis=1))
        ]
        packed = (
            np.ascontiguousarray(np.concatenate(windows, axis=1), ">u2")
            .view(">u8")
            .ravel()
        )
        ngrams = packed.astype(np.uint64)
        costs = np.where(ngrams % len(IS_LETTER), self._arrays.costs(ngrams), 0.0)
        savings = (costs.reshape(-1, 7) * [1, 1, 1, 1, -1, -1, -1]).sum(axis=1)
        deletion_costs = np.where(
            (symbols[spaces - 2] == SEPARATOR) & (symbols[spaces + 2] == SEPARATOR),
            _SPACING,
            _SPLIT_PENALTY,
        )
        is_unchanged = np.ones(len(starts), bool)
        is_unchanged[
            np.searchsorted(
                np.flatnonzero(symbols == 0)[::2],
                spaces[savings > deletion_costs - 1e-6],
            )
            - 1
        ] = False
        return is_unchanged


def deobfuscate(
    docs: DataFrame, model: CharacterModel | CharacterNgramTable
) -> DataFrame:
    """Append the lowercased, deobfuscated text as ``restored``. Null text is treated as empty."""
    return append_from_deobfuscated(
        docs, text_or_empty(), model, "restored STRING", lambda restored: [restored]
    )


def append_from_deobfuscated(
    df: DataFrame,
    text: Column,
    model: CharacterModel | CharacterNgramTable,
    schema: str,
    compute: Callable[..., Iterable],
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to blocks of deobfuscated ``text``.

    An in-memory model needs no shuffle. With a table-backed model, each distinct span is decoded once using the
    n-grams in its lattice, and the corrections are joined back to the rows.
    """
    text = make_valid_utf8(text)
    if isinstance(model, CharacterModel):
        decoder = Deobfuscator(model)
        return append_computed_columns(
            df, [text], schema, lambda texts: compute(decoder.restore(texts))
        )

    def compute_with_corrections(texts: pa.Array, corrections: pa.Array) -> Iterable:
        return compute(
            _apply_corrections(
                _split_at_suspect_spans(texts),
                (dict(pairs or ()) for pairs in corrections.to_pylist()),
            )
        )

    join_key = temp_column_name()
    corrections_col = temp_column_name()
    digest = unhex(sha2(text, 256))
    corrections = _compute_corrections(
        df.select(digest.alias("digest"), text.alias("text")), model
    ).toDF(join_key, corrections_col)
    joined = attach(df.withColumn(join_key, digest), corrections, [join_key])
    return append_computed_columns(
        joined, [text, col(corrections_col)], schema, compute_with_corrections
    ).drop(join_key, corrections_col)


@functools.lru_cache(1 << 16)
def symbol_of(character: str) -> int:
    """Map a character to its language model symbol."""
    return (
        ord(character)
        if character.isalpha() and ord(character) < len(IS_LETTER)
        else SEPARATOR
    )


def readings(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the span's lattice: a list of (output, channel cost) candidates for each character or plain word.

    No word has the same character four times in a row, so longer runs are truncated to three.
    """
    span = _REPEATED_CHAR_PATTERN.sub(r"\1\1\1", span)
    content_end = len(span.rstrip(_TRAILING_PUNCTUATION))
    split_positions = {
        span.find(" ", *run.span())
        for run in _SEPARATOR_RUN_PATTERN.finditer(span)
        if (run.start() > 1 and span[run.start() - 2] not in _SEPARATORS)
        or (run.end() + 1 < content_end and span[run.end() + 1] not in _SEPARATORS)
    }
    for part in _SPAN_PART_PATTERN.finditer(span):
        if part["letters"]:
            yield from ([(letter, 0.0)] for letter in part[0])
            continue
        position, token = part.start(), part[0]
        if len(token) > 1:
            yield [(token, 0.0)]
            continue
        if position in split_positions:
            yield [(token, 0.0), ("", _SPLIT_PENALTY)]
            continue
        lookalikes = _LOOKALIKES.get(token, "") if position < content_end else ""
        candidates = [
            (token, _LITERAL_SIGN if lookalikes else 0.0),
            *((letter, _SUBSTITUTION) for letter in lookalikes),
        ]
        if token in _INVISIBLE_CHARS:
            candidates = [("", 0.0)]
        elif position < content_end and token in _SEPARATORS:
            candidates.append(("", _SPACING))
        elif 0 < position < content_end and token == span[position - 1]:
            candidates.append(
                ("", 0.0 if span.endswith(2 * token, 0, position) else _REPETITION)
            )
        yield candidates


def _score_output(
    step: Callable[[int, int], tuple[int, float]], context: int, output: str
) -> tuple[int, float]:
    total_cost = 0.0
    for character in output:
        context, cost = step(context, symbol_of(character))
        total_cost += cost
    return context, total_cost


def _viterbi_decode(walk: Callable[[int, str], tuple[int, float]], span: str) -> str:
    """Decode a span, keeping the lowest-cost path per language model context. Paths are linked lists of outputs."""
    paths, best_cost = {SEPARATOR: (0.0, None)}, 0.0
    for candidates in readings(span):
        beam_cutoff = best_cost + _BEAM_THRESHOLD
        best_cost = math.inf
        next_paths = {}
        for context, (cost, path) in paths.items():
            for output, channel_cost in candidates if cost <= beam_cutoff else ():
                next_context, model_cost = walk(context, output)
                total_cost = cost + channel_cost + model_cost
                if (
                    next_context not in next_paths
                    or total_cost < next_paths[next_context][0]
                ):
                    next_paths[next_context] = total_cost, (path, output)
                    best_cost = total_cost if total_cost < best_cost else best_cost
        paths = next_paths
    _, path = paths[
        min(paths, key=lambda context: paths[context][0] + walk(context, " ")[1])
    ]
    outputs = []
    while path:
        path, output = path
        outputs.append(output)
    return "".join(reversed(outputs))


def _extract_lattice_ngrams(span: str) -> np.ndarray:
    """Return the distinct n-grams on all paths through a span's lattice, including the trailing separator."""
    contexts, ngrams = {SEPARATOR}, set()

    def record_ngram(context: int, symbol: int) -> tuple[int, float]:
        next_context, ngram = advance_context(context, symbol)
        ngrams.add(ngram)
        return next_context, 0.0

    for candidates in itertools.chain(readings(span), [[(" ", 0.0)]]):
        contexts = {
            _score_output(record_ngram, context, output)[0]
            for context in contexts
            for output, _ in candidates
        }
    return np.fromiter(ngrams - {None}, np.uint64).view(np.int64)


def _compute_corrections(texts: DataFrame, model: CharacterNgramTable) -> DataFrame:
    """Return the ``digest`` of each ``text`` that needs correcting, with a map of its obfuscated spans to their decodings."""

    def extract_spans(block: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [sorted(set(parts[1::2])) for parts in _split_at_suspect_spans(block)],
                pa.list_(pa.string()),
            )
        ]

    def extract_ngrams(spans: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                list(map(_extract_lattice_ngrams, spans.to_pylist())),
                pa.list_(pa.int64()),
            )
        ]

    def decode_span(span: str, probabilities: list[tuple[int, float]]) -> str:
        costs = {None: 0.0} | {
            ngram % (1 << 64): -math.log(probability)
            for ngram, probability in probabilities
        }

        def step(context: int, symbol: int) -> tuple[int, float]:
            next_context, ngram = advance_context(context, symbol)
            return next_context, costs[ngram]

        return _viterbi_decode(functools.partial(_score_output, step), span)

    def decode_block(spans: pa.Array, probabilities: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                list(map(decode_span, spans.to_pylist(), probabilities.to_pylist())),
                pa.string(),
            )
        ]

    def collect_map(key: str, value: str) -> Column:
        return map_from_entries(collect_set(struct(key, value)))

    with Scratch(texts.sparkSession) as scratch:
        span_lists = append_computed_columns(
            texts.toDF("digest", "spans"),
            [col("spans")],
            "spans ARRAY<STRING>",
            extract_spans,
        )
        text_spans = stored(span_lists, scratch).select(
            "digest", explode("spans").alias("span")
        )
        span = col("span")
        distinct_spans = text_spans.select("span").distinct()
        lattices = append_computed_columns(
            distinct_spans,
            [span],
            "grams ARRAY<BIGINT>",
            extract_ngrams,
            _SPAN_BLOCK_BYTES,
        )
        span_ngrams = stored(lattices, scratch).select(
            "span", explode("grams").alias("gram")
        )
        probabilities = stored(
            model.chances(span_ngrams.select("gram").distinct()), scratch
        )
        scored = (
            span_ngrams.join(probabilities, "gram")
            .groupBy("span")
            .agg(collect_map("gram", "chance").alias("reading"))
        )
        decoded = append_computed_columns(
            scored,
            [span, col("reading")],
            "reading STRING",
            decode_block,
            _SPAN_BLOCK_BYTES,
        )
        corrections = stored(decoded.filter("reading != span"), scratch)
        return stored(
            text_spans.join(corrections, "span")
            .groupBy("digest")
            .agg(collect_map("span", "reading").alias("readings"))
        )


def _apply_corrections(
    split_texts: Iterable[list[str]], corrections: Iterable[dict[str, str]]
) -> pa.Array:
    """Apply each text's corrections to its suspect spans and rejoin the parts."""
    restored = []
    for parts, replacements in zip(split_texts, corrections):
        parts[1::2] = [replacements.get(span, span) for span in parts[1::2]]
        restored.append("".join(parts))
    return pa.array(restored, pa.string())


def _split_at_suspect_spans(texts: pa.Array) -> Iterator[list[str]]:
    """Lowercase each text and split it into parts, with the suspect spans at odd indices."""
    code_points, offsets = to_lower_code_points(texts)
    return _split_at_boundaries(
        code_points, offsets, *_find_suspect_spans(code_points, offsets)
    )


def _split_at_boundaries(
    code_points: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[list[str]]:
    block_text = code_points.tobytes().decode("utf-32-le")
    boundaries = np.column_stack([starts, ends]).ravel().tolist()
    boundary_offsets = (2 * np.searchsorted(starts, offsets)).tolist()
    for text_start, text_end, first, last in zip(
        offsets.tolist(), offsets[1:].tolist(), boundary_offsets, boundary_offsets[1:]
    ):
        yield [
            block_text[start:end]
            for start, end in itertools.pairwise(
                [text_start, *boundaries[first:last], text_end - 1]
            )
        ]


def _is_plain_words(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans made up only of words with no tripled letter, separated by " " or ". "."""
    positions = concat_ranges(starts, ends - starts)
    first, second, third = (
        code_points.take(positions + shift, mode="clip") for shift in range(3)
    )
    in_word = IS_LETTER.take(first, mode="clip") & (
        (first != second) | (first != third)
    )
    is_delimiter = ((first == SEPARATOR) & IS_LETTER.take(second, mode="clip")) | (
        (first == ord(".")) & (second == SEPARATOR)
    )
    return np.logical_and.reduceat(
        in_word | is_delimiter, lengths_to_offsets(ends - starts)[:-1]
    )


def _find_suspect_spans(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that may be obfuscated.

    These are words that mix letters with lookalikes or contain a tripled letter, and runs of spaced-out fragments.
    """
    flag_table = IS_LETTER.astype(np.uint8)
    for bit, characters in (
        (2, [*_LOOKALIKES, *_INVISIBLE_CHARS]),
        (4, _TRAILING_PUNCTUATION),
        (8, _SEPARATORS),
    ):
        flag_table[list(map(ord, characters))] |= bit
    flags = flag_table.take(code_points, mode="clip")
    is_letter, is_lookalike, is_punctuation, is_separator = (
        (flags & bit) > 0 for bit in (1, 2, 4, 8)
    )

    def lead(values: np.ndarray, distance: int) -> np.ndarray:
        return np.roll(values, -distance)

    def is_fragment_boundary(direction: int) -> np.ndarray:
        in_token, has_letter = is_core_char, is_letter
        for distance in range(
            direction, direction * (_MAX_FRAGMENT_LENGTH + 1), direction
        ):
            in_token = in_token & lead(is_core_char, distance)
            has_letter = has_letter | (in_token & lead(is_letter, distance))
        return has_letter & ~in_token

    is_word_char = is_letter | (is_lookalike & ~is_separator)
    is_core_char = is_word_char & ~is_punctuation
    is_single_char = is_word_char & ~lead(is_word_char, -1) & ~lead(is_core_char, 1)
    separator_runs = find_runs(is_separator, offsets)
    before = separator_runs.starts - 1
    after = separator_runs.starts + separator_runs.lengths
    between_single_chars = is_single_char[before] & is_single_char[after]
    adjacent_to_letter = is_letter[before] | is_letter[after]
    starts_spaced_triple = (
        between_single_chars
        & lead(between_single_chars, 1)
        & (after == lead(before, 1))
    )
    inside_word = (
        ~np.logical_or.reduceat(code_points == SEPARATOR, separator_runs.starts)
        & is_letter[before]
        & is_letter[after]
    )
    splits_word = inside_word | (
        is_fragment_boundary(-1)[before] & is_fragment_boundary(1)[after]
    )
    is_suspect_separator = np.zeros_like(is_separator)
    joins_fragments = np.zeros_like(is_separator)
    is_suspect_separator[separator_runs.starts] = splits_word | (
        starts_spaced_triple & (adjacent_to_letter | lead(adjacent_to_letter, 1))
    )
    joins_fragments[is_separator] = np.repeat(
        splits_word | starts_spaced_triple | lead(starts_spaced_triple, -1),
        separator_runs.lengths,
    )
    is_suspect_lookalike = is_lookalike & (
        lead(is_letter, 1) | (lead(is_letter, -1) & ~is_punctuation)
    )
    is_doubled = is_letter & (code_points == lead(code_points, 1))
    suspect_positions = np.flatnonzero(
        is_suspect_separator | is_suspect_lookalike | (is_doubled & lead(is_doubled, 1))
    )

    words = find_runs(is_letter | is_lookalike | joins_fragments, offsets)
    suspect_indices = np.unique(
        np.searchsorted(words.starts, suspect_positions, side="right") - 1
    )
    return (
        words.starts[suspect_indices],
        words.starts[suspect_indices] + words.lengths[suspect_indices],
    )
