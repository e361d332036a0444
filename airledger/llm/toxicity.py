"""Toxicity scoring that is robust to obfuscated spelling.

Each text is normalized by ``deobfuscation`` and then scored with a noisy-OR model: each word contributes the
learned probability of its strongest *feature*, either the whole word or a prefix. Slurs therefore weigh the same
in long and short texts, and benign words never affect the score, regardless of their number.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode, expr, struct

from airledger.llm.arrays import (
    run_start_mask,
    to_list_array,
    logistic,
    offsets_to_parent_indices,
)
from airledger.llm.characters import (
    IS_LETTER,
    CharacterModel,
    CharacterNgramTable,
    to_lower_code_points,
)
from airledger.llm.deobfuscation import append_from_deobfuscated
from airledger.llm.examples import sample_labelled_docs
from airledger.llm.frames import stored, text_or_empty
from airledger.llm.words import distinct_per_text, find_runs, hash_shingles, hash_spans
from airledger.sources.scratch import Scratch

# Word prefixes of these lengths are also features, so that other inflections of a word match.
_STEM_LETTERS = (4, 5, 6, 8)
_FEATURES_PER_WORD = 1 + len(_STEM_LETTERS)
# Prior log odds that a feature is a true indicator of toxicity, and the assumed precision of such a feature.
_PRIOR_LOG_ODDS, _REAL_PRECISION = -5.0, 0.95
# Non-toxic pseudo-count that smooths feature probabilities, so one occurrence of a rare feature is not enough.
_CAUTION = 4.0
# EM settings. _DOUBT is a non-toxic pseudo-count that shrinks the weights of uninformative features to zero.
_DOUBT = 1.0
_UNEXPLAINED = 1e-3
_MIN_BLAME = 0.02
_ITERATIONS = 30


@dataclass(frozen=True)
class ToxicityClassifier:
    """Noisy-OR classifier with a language model for deobfuscation and a toxicity probability per feature."""

    characters: CharacterModel | CharacterNgramTable
    cues: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        max_features: int = 50_000,
    ) -> "ToxicityClassifier":
        """Fit the language model on all ``docs`` and learn features from ``labels`` (``doc_id``, ``label``).

        Samples at most ``max_examples`` labelled documents and deduplicates them. Only the ``max_features``
        features most associated with toxicity are considered. Without toxic examples, every score is 0.
        """
        char_model = CharacterModel.count(docs)

        def featurize(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            features, offsets = _extract_features(texts)
            return [
                to_list_array(*distinct_per_text(features, offsets)),
                _compute_minhashes(features, offsets),
            ]

        texts = docs.select("doc_id", text_or_empty().alias("cues"))
        sample = sample_labelled_docs(texts, labels, max_examples)
        schema = "cues ARRAY<BIGINT>, family BIGINT"
        featurized = append_from_deobfuscated(
            sample, col("cues"), char_model, schema, featurize
        )
        first = F.min(struct("doc_id", "cues")).alias("first")
        with Scratch(docs.sparkSession) as scratch:
            examples = stored(
                featurized.groupBy("family", "label")
                .agg(first)
                .select("label", "first.*"),
                scratch,
            )
            exploded = examples.select("doc_id", "label", explode("cues").alias("cue"))
            counts = exploded.groupBy("cue").agg(
                F.sum("label").alias("toxic"), count("*").alias("seen")
            )
            ranked = counts.filter("toxic > 1 AND 2 * toxic > seen").orderBy(
                expr("seen - 2 * toxic"), "cue"
            )
            candidates = broadcast(stored(ranked.limit(max_features), scratch))
            evidence = (
                exploded.filter("label = 1")
                .join(candidates, "cue")
                .select("doc_id", "cue", "seen")
                .toArrow()
            )
            n_total, n_toxic = examples.agg(
                count("*"), count_if(col("label") == 1)
            ).first()
        ordered = evidence.sort_by([("doc_id", "ascending"), ("cue", "ascending")])
        return cls(
            char_model,
            *_fit_feature_probabilities(
                ordered, toxic_share=(n_toxic + 1) / (n_total + 2)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the probability that a row's full text is toxic. Null text is treated as empty.

        Rows are shuffled only if the language model is too large to fit in a task.
        """
        vocabulary = self.cues
        log_clean_probs = np.log1p(-self.chances)

        def predict(texts: pa.Array) -> list[np.ndarray]:
            features, offsets = _extract_features(texts)
            vocab_idx = (
                pc.index_in(pa.array(features), pa.array(vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            hits = np.flatnonzero(vocab_idx >= 0)
            word_starts = np.flatnonzero(run_start_mask(hits // _FEATURES_PER_WORD))
            word_log_probs = np.minimum.reduceat(
                log_clean_probs[vocab_idx[hits]], word_starts
            )
            return [
                1
                - np.exp(
                    np.bincount(
                        offsets_to_parent_indices(
                            np.searchsorted(hits[word_starts], offsets)
                        ),
                        word_log_probs,
                        len(texts),
                    )
                )
            ]

        return append_from_deobfuscated(
            docs, text_or_empty(), self.characters, "score DOUBLE", predict
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed features and per-text offsets. Repeated letters are collapsed so either spelling matches."""
    code_points, offsets = to_lower_code_points(texts)
    is_letter = IS_LETTER.take(code_points, mode="clip")
    keep_mask = run_start_mask(code_points) | ~is_letter
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    words = find_runs(is_letter[keep_mask], offsets)
    data = code_points[keep_mask].astype(np.uint16).view(np.uint8)
    word_hashes = hash_spans(data, 2 * words.starts, 2 * words.lengths)

    def hash_prefixes(size: int) -> np.ndarray:
        hashes = ~word_hashes
        long_idx = np.flatnonzero(words.lengths > size)
        hashes[long_idx] = ~hash_spans(
            data, 2 * words.starts[long_idx], np.full(len(long_idx), 2 * size)
        )
        return hashes

    return (
        np.column_stack([word_hashes, *map(hash_prefixes, _STEM_LETTERS)])
        .ravel()
        .view(np.int64),
        words.offsets * _FEATURES_PER_WORD,
    )


def _compute_minhashes(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the MinHash of each text's five-word shingles. Near-duplicates usually share this value."""
    shingles, offsets = hash_shingles(
        features[::_FEATURES_PER_WORD].view(np.uint64), offsets // _FEATURES_PER_WORD, 5
    )
    minhashes = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes, offsets_to_parent_indices(offsets), shingles.view(np.int64)
    )
    return minhashes


def _fit_feature_probabilities(
    evidence: pa.Table, toxic_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the informative features and their toxicity probabilities.

    Each probability is the feature's smoothed precision times the posterior that it is a true indicator.
    ``evidence`` lists the features of the toxic examples, with their document frequency over all examples in ``seen``.
    Expectation maximisation (EM) attributes each example to its features, and those that merely co-occur are pruned.
    """
    features, first_idx, feature_idx, toxic_freq = np.unique_all(
        evidence["cue"].to_numpy()
    )
    doc_idx = np.unique_inverse(evidence["doc_id"].to_numpy()).inverse_indices
    doc_freq = evidence["seen"].to_numpy()[first_idx]
    toxic_llr = np.log(_REAL_PRECISION / toxic_share)
    clean_llr = np.log((1 - toxic_share) / (1 - _REAL_PRECISION))
    posterior = logistic(
        _PRIOR_LOG_ODDS + toxic_freq * toxic_llr - (doc_freq - toxic_freq) * clean_llr
    )
    weights = probabilities = posterior * toxic_freq / (doc_freq + _CAUTION)
    for _ in range(_ITERATIONS):
        doc_probs = 1 - (1 - _UNEXPLAINED) * np.exp(
            np.bincount(doc_idx, np.log1p(-weights)[feature_idx])
        )
        weights = (
            weights
            * np.bincount(feature_idx, 1 / doc_probs[doc_idx])
            / (doc_freq + _DOUBT)
        )
    return features[weights > _MIN_BLAME], probabilities[weights > _MIN_BLAME]
