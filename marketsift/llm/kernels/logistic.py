"""Sparse multinomial logistic regression, fitted by FTRL-Proximal (McMahan et al., 2013)."""

import math
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np

from marketsift.llm.kernels.arrays import offsets_to_row_indices, slice_by_size
from marketsift.llm.kernels.ngrams import SparseRows

_PRODUCTS_PER_BLOCK = 500_000


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with sparse feature-by-class ``weights`` and a per-class ``bias``."""

    weights: SparseRows
    bias: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """Compute the class logits for each row of features."""
        offsets = self.weights.offsets
        logits = np.tile(self.bias.astype(float), len(features))
        sizes = offsets[features.columns + 1] - offsets[features.columns]
        active = np.flatnonzero(sizes)
        row_starts = offsets_to_row_indices(features.offsets) * len(self.bias)
        for entries in (
            active[block] for block in slice_by_size(sizes[active], _PRODUCTS_PER_BLOCK)
        ):
            weights = self.weights.take(features.columns[entries])
            entries = np.repeat(entries, sizes[entries])
            products = features.values[entries] * weights.values
            logits += np.bincount(
                row_starts[entries] + weights.columns, products, len(logits)
            )
        return logits.reshape(-1, len(self.bias))


def _observed_feature_class_pairs(
    features: SparseRows, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the observed (feature, class) pairs as sorted flat indices into the weight matrix."""
    flat_indices = (
        np.unique(features.take(np.flatnonzero(labels == label)).columns)
        * np.int64(n_classes)
        + label
        for label in range(n_classes)
    )
    return np.sort(np.concatenate(list(flat_indices)))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic-net penalties.

    ``l1`` keeps the weights of uninformative features at exactly zero, and ``l2`` shrinks the
    others. Small samples train for more than ``epochs`` passes to reach ``min_steps``. With
    ``only_pairs_seen``, only observed (feature, class) pairs get weights, so the optimiser state is
    bounded by the sample size regardless of the number of classes.
    """

    learning_rate: float
    l1: float
    l2: float
    epochs: int = 3
    batch_rows: int = 16
    min_steps: int = 400
    only_pairs_seen: bool = False

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights that minimise the regularised cumulative loss."""
        denominator = (1 + np.sqrt(grad_sq_sum)) / self.learning_rate + self.l2
        return (z.clip(-self.l1, self.l1) - z) / denominator

    def fit(
        self,
        features: SparseRows,
        shape: tuple[int, int],
        labels: np.ndarray,
        sample_weight: np.ndarray,
    ) -> LinearModel:
        """Fit a model of ``shape`` (n_features, n_classes) to weighted, labelled rows."""
        n_features, n_classes = shape
        coords = _observed_feature_class_pairs(features, labels, n_classes)
        if not self.only_pairs_seen:
            coords = (
                np.unique(coords // n_classes)[:, None] * n_classes + range(n_classes)
            ).ravel()
        # Treat the bias as an extra constant feature. State is stored only for these coordinates.
        coords = np.append(coords, n_features * n_classes + np.arange(n_classes))
        offsets = np.searchsorted(coords, np.arange(n_features + 2) * n_classes).astype(
            np.int32
        )
        slots = SparseRows(
            offsets, (coords % n_classes).astype(np.int32), np.arange(len(coords))
        )
        z, grad_sq_sum = np.zeros((2, len(coords)), np.float32)

        rng = np.random.default_rng(0)
        epochs = max(
            self.epochs, math.ceil(self.min_steps * self.batch_rows / len(features))
        )
        order = np.concatenate([rng.permutation(len(features)) for _ in range(epochs)])
        for rows in map(np.array, batched(order, self.batch_rows)):
            batch = features.take(rows)
            active, inverse = np.unique(
                np.append(batch.columns, n_features), return_inverse=True
            )
            dense = np.zeros((len(rows), len(active)), np.float32)
            dense[:, -1] = 1
            dense[offsets_to_row_indices(batch.offsets), inverse[:-1]] = batch.values

            state = slots.take(active)
            slot_ids = state.values
            positions = (offsets_to_row_indices(state.offsets), state.columns)
            old_z = z[slot_ids]
            old_grad_sq_sum = grad_sq_sum[slot_ids]
            weights = np.zeros((len(active), n_classes), np.float32)
            weights[positions] = old_weights = self._weights(old_z, old_grad_sq_sum)
            errors = softmax(dense @ weights)
            errors[np.arange(len(rows)), labels[rows]] -= 1
            gradient = (
                dense.T @ (errors * sample_weight[rows, None]).astype(np.float32)
            )[positions]
            new_grad_sq_sum = old_grad_sq_sum + gradient**2
            sigma = (
                np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)
            ) / self.learning_rate
            z[slot_ids] = old_z + gradient - sigma * old_weights
            grad_sq_sum[slot_ids] = new_grad_sq_sum

        weights = self._weights(z, grad_sq_sum)
        nonzero = slots.with_values(weights[:-n_classes])
        nonzero = replace(nonzero, offsets=nonzero.offsets[:-1].astype(np.int32))
        return LinearModel(nonzero, weights[-n_classes:].copy())


def fit_temperature(
    logits: np.ndarray, targets: np.ndarray, sample_weight: np.ndarray
) -> float:
    """Fit the softmax temperature on held-out rows (Guo et al., 2017); return 1 for empty input.

    Targets are smoothed as if there were one extra row of unknown class. Otherwise a perfectly
    classified sample would drive the temperature to zero.
    """
    n_rows, n_classes = logits.shape
    if n_rows == 0:
        return 1.0
    smoothed = (n_rows * targets + 1 / n_classes) / (n_rows + 1)
    low, high = 1e-3, 1e3
    for _ in range(40):
        mid = math.sqrt(low * high)
        overconfident = (
            sample_weight @ ((softmax(logits / mid) - smoothed) * logits).sum(1) > 0
        )
        low, high = (mid, high) if overconfident else (low, mid)
    return mid
