"""Quality classifier using a factorisation machine over hashed words, text statistics and metadata.

Pairwise terms capture feature interactions that a linear model cannot, such as uppercase being normal in short
texts but suspicious in long ones. The model is fitted on a bounded sample and scores a corpus in one pass
without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from airledger.llm.arrays import (
    run_start_mask,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from airledger.llm.examples import sample_labelled_docs
from airledger.llm.factorisation import FactorisationMachine, SparseRows
from airledger.llm.frames import append_computed_columns, text_or_empty
from airledger.llm.words import (
    Spans,
    distinct_per_text,
    is_whitespace,
    lower_ascii,
    find_runs,
    hash_shingles,
    hash_spans,
)

# Byte classes used for frequency features: uppercase, digits, clause punctuation, ! and ?, symbols and newlines.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_NUM_STATISTICS = 2 * (len(_BYTE_CLASSES) + 4) + 4
_METADATA_BUCKETS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents to collect, each with up to ``word_buckets`` word features.
        word_buckets: Number of hash buckets for word features.
        rank: Dimension of each feature's latent vector.
        steps, batch, pace, decay: Number of gradient steps, batch size, learning rate and L2 penalty.
    """

    max_examples: int = 8000
    word_buckets: int = 1 << 14
    rank: int = 8
    steps: int = 500
    batch: int = 48
    pace: float = 0.15
    decay: float = 2e-4


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and its feature extraction settings."""

    machine: FactorisationMachine
    word_buckets: int
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``label``). Each ``metadata`` value, including null, is a categorical feature.

        Examples are deduplicated by ``doc_id``. With no examples, every score is 0.5.
        """
        n_buckets = config.word_buckets

        def featurise(texts: pa.Array, categories: pa.Array) -> list[pa.Array]:
            rows = _extract_features(texts, categories, n_buckets)
            return [
                to_list_array(rows.features, rows.offsets),
                to_list_array(rows.values, rows.offsets),
            ]

        inputs = docs.select(
            "doc_id",
            text_or_empty().alias("features"),
            _hash_categories(metadata).alias("values"),
        )
        sample = sample_labelled_docs(inputs, labels, config.max_examples)
        schema = "features ARRAY<INT>, values ARRAY<FLOAT>"
        featurised = append_computed_columns(
            sample, [col("features"), col("values")], schema, featurise
        )
        examples = featurised.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")

        model = FactorisationMachine(
            _NUM_STATISTICS + _METADATA_BUCKETS + n_buckets,
            config.rank if len(examples) else 0,
        )
        if len(examples):
            features, values = (
                examples[name].combine_chunks() for name in ("features", "values")
            )
            rows = SparseRows(
                features.values.to_numpy(),
                values.values.to_numpy(),
                features.offsets.to_numpy(),
            )
            model.fit(
                rows,
                examples["label"].to_numpy(),
                config.steps,
                config.batch,
                config.pace,
                config.decay,
            )
        return cls(model, n_buckets, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the probability of label 1, using each row's full text. Null text is treated as empty."""
        model, n_buckets = self.machine, self.word_buckets

        def predict(texts: pa.Array, categories: pa.Array) -> list[np.ndarray]:
            return [
                model.probabilities(_extract_features(texts, categories, n_buckets))
            ]

        return append_computed_columns(
            docs,
            [text_or_empty(), _hash_categories(self.metadata)],
            "score DOUBLE",
            predict,
        )


def _hash_categories(metadata: Sequence[Column]) -> Column:
    hashed = (
        pmod(xxhash64(lit(index), column), lit(_METADATA_BUCKETS))
        for index, column in enumerate(metadata)
    )
    return array(*hashed).cast("array<int>")


def _extract_features(
    texts: pa.Array, categories: pa.Array, word_buckets: int
) -> SparseRows:
    """Build a sparse row per text: statistics, categories, then square roots of relative word bucket frequencies."""
    data, offsets = to_byte_buffers(texts)
    words = find_runs(~is_whitespace(data), offsets)
    hashes = hash_spans(lower_ascii(data), words.starts, words.lengths)
    flat_indices = offsets_to_parent_indices(words.offsets) * word_buckets + (
        hashes % np.uint64(word_buckets)
    ).view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, buckets = np.divmod(flat_indices, word_buckets)

    statistics = _compute_text_statistics(data, offsets, words, hashes)
    category_ids = categories.flatten().to_numpy().reshape(len(texts), -1)
    fixed_features = np.hstack(
        [
            np.broadcast_to(np.arange(_NUM_STATISTICS), statistics.shape),
            _NUM_STATISTICS + category_ids,
        ]
    )
    n_fixed = fixed_features.shape[1]
    buckets_per_text = np.bincount(text_indices, minlength=len(texts))
    row_offsets = lengths_to_offsets(n_fixed + buckets_per_text)
    rows = SparseRows(
        np.empty(row_offsets[-1], np.int32),
        np.empty(row_offsets[-1], np.float32),
        row_offsets,
    )
    fixed_indices = row_offsets[:-1, None] + np.arange(n_fixed)
    word_indices = concat_ranges(row_offsets[:-1] + n_fixed, buckets_per_text)
    rows.features[fixed_indices], rows.values[fixed_indices] = (
        fixed_features,
        np.hstack([statistics, np.ones(category_ids.shape)]),
    )
    rows.features[word_indices] = _NUM_STATISTICS + _METADATA_BUCKETS + buckets
    rows.values[word_indices] = np.sqrt(counts / np.diff(words.offsets)[text_indices])
    return rows


def _compute_text_statistics(
    data: np.ndarray, offsets: np.ndarray, words: Spans, hashes: np.ndarray
) -> np.ndarray:
    """Compute a bias term, three length features, byte class ratios and four repetition ratios for each text."""
    n_texts = len(offsets) - 1
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    class_ids = byte_to_class[data]
    positions = np.flatnonzero(class_ids)
    class_counts = np.bincount(
        offsets_to_parent_indices(np.searchsorted(positions, offsets)) * n_classes
        + class_ids[positions],
        minlength=n_texts * n_classes,
    )

    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(words.offsets), 1)
    lines = find_runs(data != ord("\n"), offsets)
    text_indices = offsets_to_parent_indices(words.offsets)
    consecutive_repeats = np.bincount(
        text_indices[~run_start_mask(hashes) & ~run_start_mask(text_indices)],
        minlength=n_texts,
    )
    ratios = np.column_stack(
        [
            class_counts.reshape(n_texts, n_classes)[:, 1:] / n_bytes[:, None],
            consecutive_repeats / n_words,
            _duplicate_ratio(hashes, words.offsets),
            _duplicate_ratio(*hash_shingles(hashes, words.offsets, 3)),
            _duplicate_ratio(
                hash_spans(data, lines.starts, lines.lengths), lines.offsets
            ),
        ]
    )
    log_lengths = np.log(
        [n_words, n_bytes / n_words, n_bytes / np.maximum(np.diff(lines.offsets), 1)]
    ).T
    # The square root spreads out small ratios; the constants scale all statistics to a similar range.
    return np.column_stack(
        [np.ones(n_texts), log_lengths / 4, 3 * ratios, 3 * np.sqrt(ratios)]
    )


def _duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(distinct_per_text(values, offsets)[1])) / np.maximum(
        counts, 1
    )
