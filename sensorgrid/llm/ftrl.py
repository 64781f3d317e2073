"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sensorgrid.llm.arrays import RaggedArray

_TEMPERATURES = np.geomspace(0.05, 20, 121)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the elastic-net penalties. A weight is exactly zero while its accumulator has ``|z| <= l1``.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the penalties.

        As in the paper, ``z`` accumulates the adjusted gradients and ``n`` the squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(
        self,
        features: RaggedArray,
        values: np.ndarray,
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit a weight matrix indexed by feature and class.

        Each row of ``features`` holds one example's distinct feature indices, aligned with ``values``.
        """
        z, n = np.zeros((2, *shape), np.float32)
        examples = list(
            zip(features.rows(), RaggedArray(values, features.offsets).rows(), labels)
        )
        for indices, feature_values, label in examples * self.epochs:
            active_z = z.take(indices, axis=0)
            active_n = n.take(indices, axis=0)
            weights = self._leader(active_z, active_n)
            errors = np.exp(log_softmax(feature_values @ weights))
            errors[label] -= 1
            gradients = np.outer(feature_values, errors)
            updated_n = active_n + gradients**2
            z[indices] = (
                active_z
                + gradients
                - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
            )
            n[indices] = updated_n
        return self._leader(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed with one pseudo-count per class, so that a perfect model does not get unbounded confidence.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: -(
                targets * log_softmax(logits / temperature)
            ).sum(),
        )
    )
