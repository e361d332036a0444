"""A SentencePiece BPE model, represented as lookup tables for vectorized tokenization."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airledger.llm.arrays import GOLDEN_RATIO_64

# The character that represents a space in a model's pieces.
SPACE_MARKER = "▁"

# Constants from the model's protobuf schema: piece types, the BPE model type, and the field numbers read here.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND, _BYTE_FALLBACK = 3, 35
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES = 2, 3, 4

_NO_MERGE_RANK = np.iinfo(np.int32).max


class PieceModel:
    """A model's vocabulary, and the merge tables used to check which pieces can be adjacent.

    Only BPE models with byte fallback and no text normalisation are supported; others raise ``ValueError``.

    Attributes:
        surfaces: The bytes that each id decodes to.
        lengths: The length of each surface form in bytes.
        byte_ids: The fallback id for each byte, used when no piece covers it.
        searched: The ids reachable through merges, sorted by their bytes.
        lowest, highest: Those pieces as rows of 8-byte words, padded with 0x00 and 0xFF respectively.
    """

    def __init__(self, serialized: bytes):
        model_fields = list(_fields(serialized))
        entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        texts = [entry[_TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries]
        kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        if trainer.get(_MODEL_KIND) != _BPE_MODEL_TYPE or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("only byte-pair models with byte fallback are supported")
        normalises_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_SPACES, 1
        )
        if normalises_text or not normalizer.get(_LEADING_SPACE, 1):
            raise ValueError(
                "only models that add a leading space and normalise nothing else are supported"
            )
        if set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or any(
            " " in text.lstrip(" ") for text in vocab
        ):
            raise ValueError(
                "user-defined pieces and pieces that span words are not supported"
            )

        surfaces = [_surface_bytes(text, kind) for text, kind in zip(texts, kinds)]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces])
        self.unknown_id = kinds.index(_UNKNOWN)
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.opens_word = np.array(
            [
                kind == _NORMAL and text.startswith(" ")
                for text, kind in zip(texts, kinds)
            ]
        )

        scores = np.array(
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
        )
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._index_merges(vocab, ranks)
        self.searched = np.array(
            sorted(self._trace_pieces(vocab, ranks), key=surfaces.__getitem__)
        )
        padded_width = -(-self.lengths.max() // 8) * 8
        self.lowest, self.highest = (
            np.frombuffer(
                b"".join(
                    surfaces[piece_id].ljust(padded_width, pad_byte)
                    for piece_id in self.searched
                ),
                ">u8",
            )
            .astype(np.uint64)
            .reshape(len(self.searched), -1)
            for pad_byte in (b"\x00", b"\xff")
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text tokenizes back into the same two pieces.

        Replays the merges that build both pieces in rank order, leftmost first on ties. A pair is valid
        unless, at some step, a merge across the boundary would be applied next.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._steps
        right = right * self._steps
        while len(pending):
            boundary_key = (
                self._last_symbol[left] * len(self.lengths) + self._first_symbol[right]
            )
            pos = np.searchsorted(self._merges, boundary_key)
            boundary_rank = np.where(
                self._merges[pos] == boundary_key,
                self._merge_ranks[pos],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid

    def _index_merges(self, vocab: dict[str, int], ranks: list[int]) -> None:
        merges = sorted(
            (vocab[text[:split]] * len(ranks) + vocab[text[split:]], ranks[piece_id])
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        self._merges, self._merge_ranks = map(
            np.array, zip(*merges, (len(ranks) ** 2, _NO_MERGE_RANK))
        )

    def _trace_pieces(self, vocab: dict[str, int], ranks: list[int]) -> list[int]:
        """Record each piece's first symbol, last symbol and next merge rank per step. Return the reachable ids."""
        self._steps = max(map(len, vocab))
        self._next_rank = np.full(len(ranks) * self._steps, _NO_MERGE_RANK, np.int32)
        self._first_symbol, self._last_symbol = np.zeros(
            (2, len(self._next_rank)), np.int64
        )
        reachable_ids = []
        for text, piece_id in vocab.items():
            symbols = list(text)
            for step in range(piece_id * self._steps, (piece_id + 1) * self._steps):
                self._first_symbol[step], self._last_symbol[step] = (
                    vocab[symbols[0]],
                    vocab[symbols[-1]],
                )
                pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
                best_merge = min(
                    (
                        (ranks[vocab[pair]], pos, pair)
                        for pos, pair in pairs
                        if pair in vocab
                    ),
                    default=None,
                )
                if best_merge is None:
                    break
                self._next_rank[step], pos, pair = best_merge
                symbols[pos : pos + 2] = [pair]
            if len(symbols) == 1:
                reachable_ids.append(piece_id)
        return reachable_ids


class PairCache:
    """A fixed-size cache for ``PieceModel.stay_apart``, since a few pairs account for most lookups in a corpus."""

    def __init__(self, model: PieceModel, bits: int = 20):
        self._model = model
        self._shift = np.uint64(64 - bits)
        self._entries = np.full(1 << bits, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return ``PieceModel.stay_apart``, cached. Each entry packs a pair key with its result in the lowest bit."""
        pair_keys = (left << 31) | right
        slots = ((pair_keys.view(np.uint64) * GOLDEN_RATIO_64) >> self._shift).view(
            np.int64
        )
        entries = self._entries[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = self._entries[slots[misses]] = (
                pair_keys[misses] << 1
            ) | self._model.stay_apart(left[misses], right[misses])
        return (entries & 1).astype(bool)


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_UNKNOWN: " ⁇ ", _CONTROL: ""}.get(kind, text).encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
