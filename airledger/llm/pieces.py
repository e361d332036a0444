"""SentencePiece encoding (using suffix-array matching) and decoding.

The distinct words in a batch of texts are concatenated and indexed with a suffix array. A binary search for
each vocabulary piece finds its occurrences, which form the edges of a lattice. The edges are sorted by
position and relaxed from left to right, vectorised across all words.

BPE scores are merge ranks, so the highest-scoring path is not the BPE encoding. The encoding is the unique
path on which every pair of adjacent pieces stays separate when BPE is applied to that pair alone. Edge
relaxation uses this check, so the token ids exactly match those of the SentencePiece library.
"""

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.llm.arrays import (
    to_binary_array,
    run_start_mask,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    stable_argsort,
)
from airledger.llm.frames import append_computed_columns, text_or_empty
from airledger.llm.piece_model import SPACE_MARKER, PairCache, PieceModel
from airledger.llm.suffix_arrays import SuffixArray
from airledger.sources.storage import literal_path

# Words are deduplicated within blocks of _BLOCK_BYTES and indexed in chunks of _INDEX_BYTES.
_BLOCK_BYTES = 4 << 20
_INDEX_BYTES = 1 << 18
_DECODED_IDS = 1 << 18
# Maximum distance from a cut point, in bytes, for vectorised relaxation.
_LEVELS = 64


def load_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a ``.model`` file from the local filesystem if it exists there, otherwise through Spark."""
    if Path(path).is_file():
        return PieceModel(Path(path).read_bytes())
    return PieceModel(
        bytes(spark.read.format("binaryFile").load(literal_path(path)).first().content)
    )


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without BOS or EOS tokens.

    Each row is encoded independently, with no truncation or shuffle. Null and empty texts produce no ids. With
    ``verify``, the ids are decoded in the same pass, and ``round_trip`` indicates whether the result matches the text.
    """

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        ids = _encode(texts, model)
        yield ids
        if verify:
            chunks = slice_by_size(pc.list_value_length(ids).to_numpy(), _DECODED_IDS)
            yield pc.equal(
                pa.concat_arrays([_decode(ids[chunk], model) for chunk in chunks]),
                texts,
            )

    # Give the text the output column's name so it is overwritten rather than passed through the Python worker.
    texts = docs.withColumn("token_ids", text_or_empty()).drop("text")
    schema = "token_ids ARRAY<INT>" + (", round_trip BOOLEAN" if verify else "")
    return append_computed_columns(
        texts, [col("token_ids")], schema, encode_batch, _BLOCK_BYTES
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Append a ``text`` column decoded from ``token_ids``.

    The round trip is lossless, except that U+2581, the model's space marker, decodes to a space.
    A null list decodes to an empty string. Null and out-of-vocabulary ids map to the unknown piece, control ids
    are dropped, and invalid UTF-8 bytes become U+FFFD.
    """
    ids = col("token_ids").cast("array<int>")
    return append_computed_columns(
        df, [ids], "text STRING", lambda batch: [_decode(batch, model)], _DECODED_IDS
    )


def _encode(texts: pa.Array, model: PieceModel) -> pa.Array:
    data, offsets = to_byte_buffers(texts)
    if SPACE_MARKER.encode() in data.tobytes():
        data, offsets = to_byte_buffers(pc.replace_substring(texts, SPACE_MARKER, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)

    # No piece has a space after a non-space, so each word can be encoded independently with its leading spaces.
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    pair_cache = PairCache(model)
    chunks = slice_by_size(pc.binary_length(words.dictionary).to_numpy(), _INDEX_BYTES)
    encoded = [
        _encode_words(words.dictionary[chunk], model, pair_cache) for chunk in chunks
    ]
    word_tokens = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return to_list_array(
        word_tokens.values,
        word_tokens.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
    )


def _encode_words(
    words: pa.Array, model: PieceModel, pair_cache: PairCache
) -> pa.Array:
    data, offsets = to_byte_buffers(words)
    lattice = _Lattice(data, offsets, model, pair_cache)
    lattice.relax()
    path = lattice.path()
    return to_list_array(
        lattice.arriving[path].astype(np.int32),
        np.searchsorted(path, offsets, side="right"),
    )


class _Lattice:
    """Tokenisation lattice for a batch of words. ``arriving`` holds the selected incoming piece at each position."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        model: PieceModel,
        pair_cache: PairCache,
    ):
        self._lengths = model.lengths
        self._memo = pair_cache
        ends, self._pieces = _find_edges(data, model)
        self._longest = np.flatnonzero(run_start_mask(ends))
        self._ends = ends[self._longest]
        self._cuts = _find_cut_points(
            self._ends, self._lengths[self._pieces[self._longest]], offsets
        )
        self.arriving = np.append(0, model.byte_ids[data])

    def relax(self) -> None:
        """Select the unique valid edge at each end position, longest first, batched by distance from a cut point."""
        depths = concat_ranges(
            np.ones(len(self._cuts) - 1, np.int64), np.diff(self._cuts)
        )[self._ends - 1]
        levels = np.minimum(depths, _LEVELS + 1)
        *shallow, deep = np.split(
            stable_argsort(levels),
            np.cumsum(np.bincount(levels, minlength=_LEVELS + 2))[:-1],
        )
        for depth, level in enumerate(shallow):
            self._relax_together(self._ends[level], self._longest[level], depth)
        self._relax_in_turn(self._ends[deep], self._longest[deep], depths[deep])

    def path(self) -> np.ndarray:
        """Return the end positions of the selected pieces by backtracking from every cut point."""
        on_path = np.zeros(len(self.arriving), bool)
        positions = self._cuts[1:]
        starts = self._cuts[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[self.arriving[positions]]
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
        return np.flatnonzero(on_path)

    def _relax_together(self, ends: np.ndarray, edges: np.ndarray, depth: int) -> None:
        while len(ends):
            self.arriving[ends] = candidates = self._pieces[edges]
            lengths = self._lengths[candidates]
            is_valid = lengths == depth
            inner = np.flatnonzero(lengths < depth)
            is_valid[inner] = self._memo.stay_apart(
                self.arriving[(ends - lengths)[inner]], candidates[inner]
            )
            unresolved = np.flatnonzero(~is_valid)
            ends = ends[unresolved]
            edges = edges[unresolved] + 1

    def _relax_in_turn(
        self, ends: np.ndarray, edges: np.ndarray, depths: np.ndarray
    ) -> None:
        """Relax rare long spans with no cut point sequentially, as single-element arrays would be much slower."""
        is_valid_pair = functools.cache(
            lambda *pair: self._memo.stay_apart(*np.array(pair)[:, None])[0]
        )
        for end, edge, depth in zip(ends, edges, depths):
            for piece in self._pieces[edge:]:
                length = self._lengths[piece]
                if length == depth or (
                    length < depth and is_valid_pair(self.arriving[end - length], piece)
                ):
                    self.arriving[end] = piece
                    break


def _find_edges(data: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and id of every piece occurrence, sorted by end and then by descending length."""
    lengths = model.lengths[model.searched]
    suffixes = SuffixArray(data, lengths.max())
    first, last = suffixes.occurrences(model.lowest, model.highest, lengths)
    # Pack each edge into one integer so a single sort orders them: 30 bits for the end, 10 for length and 24 for id.
    base_keys = ((lengths << 34) | ((1023 - lengths) << 24) | model.searched).astype(
        np.uint64
    )
    edges = (
        suffixes.order[concat_ranges(first, last - first)].view(np.uint64) << 34
    ) + np.repeat(base_keys, last - first)
    edges.sort()
    edges = edges[: np.searchsorted(edges, np.uint64(len(data) + 1 << 34))]
    return (edges >> 34).view(np.int64), (edges & 0xFFFFFF).view(np.int64)


def _find_cut_points(
    ends: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positions that lie on every path: word boundaries and positions that no edge crosses."""
    positions = np.arange(offsets[-1] + 1)
    edge_starts = positions.copy()
    edge_starts[ends - 1] = ends - lengths
    is_cut_point = np.minimum.accumulate(edge_starts[::-1])[::-1] == positions
    is_cut_point[offsets] = True
    return np.flatnonzero(is_cut_point)


def _decode(token_ids: pa.Array, model: PieceModel) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.lengths)), ids, model.unknown_id)
    data, piece_offsets = to_byte_buffers(model.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
    ]

    has_prefix_space = np.diff(offsets) > 0
    first_pieces = (
        np.searchsorted(piece_offsets, offsets[:-1][has_prefix_space], side="right") - 1
    )
    has_prefix_space[np.flatnonzero(has_prefix_space)] = model.opens_word[
        ids[first_pieces]
    ]
    texts = to_binary_array(
        np.delete(data, offsets[:-1][has_prefix_space]),
        offsets - lengths_to_offsets(has_prefix_space),
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
