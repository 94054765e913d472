"""A factorisation machine for binary classification of sparse rows (Rendle, ICDM 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starcast.llm import batches


class SparseRows(NamedTuple):
    """Feature indices and values in CSR format. Rows must be non-empty, with unique features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = batches.concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries],
            self.values[entries],
            batches.lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class FactorisationMachineSettings:
    """Interaction rank and AdaGrad training hyperparameters."""

    rank: int = 8
    steps: int = 400
    batch_size: int = 64
    rate: float = 0.3
    factor_rate: float = 0.02
    decay: float = 1e-4


@dataclass
class FactorisationMachine:
    """A model with a bias, linear weights and latent factors for pairwise feature interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's log-odds, each entry's scaled factors, and their per-row sums.

        The pairwise term is computed as (square of the sum - sum of the squares) / 2, so the cost
        is linear in the number of stored entries.
        """
        starts = rows.offsets[:-1]
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(scaled, starts, axis=1)
        per_entry = (
            self.weights[rows.features] * rows.values
            - np.square(scaled).sum(axis=0) / 2
        )
        log_odds = (
            self.bias
            + np.add.reduceat(per_entry, starts)
            + np.square(sums).sum(axis=0) / 2
        )
        return log_odds.astype(float), scaled, sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return _sigmoid(self._forward(rows)[0])

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Compute mean log loss gradients for the bias and the active weights and factors."""
        log_odds, scaled, sums = self._forward(rows)
        grad_logits = (_sigmoid(log_odds) - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        entry_grad_weights = np.repeat(grad_logits, lengths) * rows.values
        entry_grad_factors = entry_grad_weights * (
            np.repeat(sums, lengths, axis=1) - scaled
        )
        features, inverse = np.unique(rows.features, return_inverse=True)
        grad_factors = np.stack(
            [np.bincount(inverse, grad) for grad in entry_grad_factors]
        )
        return (
            grad_logits.sum(),
            features,
            np.bincount(inverse, entry_grad_weights),
            grad_factors,
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        settings: FactorisationMachineSettings,
        seed: int,
    ) -> "FactorisationMachine":
        """Fit a model by minimising log loss. Parameters of unseen features stay at zero."""
        rng = np.random.default_rng(seed)
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        factors = np.zeros((settings.rank, num_features), np.float32)
        model = cls(prior, np.zeros(num_features, np.float32), factors)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.factors[:, seen_features] = rng.normal(
            0, 0.02, (settings.rank, len(seen_features))
        )
        # Start the AdaGrad accumulators above zero so a word seen once gets only a small update.
        weight_accum, factor_accum = np.full((2, num_features), 1e-3)
        for _ in range(settings.steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=settings.batch_size)
            grad_bias, active, grad_weights, grad_factors = model.gradients(
                rows.take(batch), labels[batch]
            )
            grad_weights += settings.decay * model.weights[active]
            grad_factors += settings.decay * model.factors[:, active]
            weight_accum[active] += grad_weights**2
            factor_accum[active] += np.mean(grad_factors**2, axis=0)
            model.bias -= settings.rate * float(grad_bias)
            model.weights[active] -= (
                settings.rate * grad_weights / np.sqrt(weight_accum[active])
            )
            factor_rates = settings.factor_rate / np.sqrt(factor_accum[active])
            model.factors[:, active] -= factor_rates * grad_factors
        return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
