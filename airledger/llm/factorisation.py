"""A second-order factorisation machine (Rendle, 2010) on sparse rows."""

from typing import NamedTuple

import numpy as np

from airledger.llm.arrays import (
    logistic,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """Non-empty rows in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


class FactorisationMachine:
    """Learns a weight and a latent vector per feature. Pairwise interactions are dot products of the vectors."""

    def __init__(self, num_features: int, rank: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.weights = np.zeros(num_features)
        self.factors = self._random.normal(0, 0.01, (rank, num_features))

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return logistic(self.margins(rows))

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        steps: int,
        batch_size: int,
        learning_rate: float,
        weight_decay: float,
    ) -> None:
        """Minimise logistic loss with Adagrad on random mini-batches, with an L2 penalty of ``weight_decay``."""
        num_features = len(self.weights)
        accumulators = [
            np.full_like(parameters, 1e-4)
            for parameters in (self.weights, self.factors)
        ]
        for _ in range(steps):
            batch_indices = self._random.integers(len(labels), size=batch_size)
            batch = rows.take(batch_indices)
            margins, terms, sums = self._forward(batch)
            row_indices = offsets_to_parent_indices(batch.offsets)
            errors = ((logistic(margins) - labels[batch_indices]) / batch_size)[
                row_indices
            ] * batch.values
            factor_gradients = [
                np.bincount(batch.features, errors * other_terms, num_features)
                for other_terms in sums[:, row_indices] - terms
            ]
            gradients = np.bincount(batch.features, errors, num_features), np.reshape(
                factor_gradients, self.factors.shape
            )
            for parameters, gradient, accumulator in zip(
                (self.weights, self.factors), gradients, accumulators
            ):
                gradient += weight_decay * parameters
                accumulator += gradient**2
                parameters -= learning_rate * gradient / np.sqrt(accumulator)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing pairwise interactions as (square of the sum - sum of the squares) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->j", terms, terms) / 2
        )
        return (
            np.add.reduceat(unary_terms, rows.offsets[:-1]) + (sums**2).sum(axis=0) / 2,
            terms,
            sums,
        )
