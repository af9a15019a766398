"""Sparse, calibrated logistic regression over feature sets, trained on a bounded sample."""

import warnings
from typing import NamedTuple

import numpy as np

from spreadlake.llm.arrays import is_run_start
from spreadlake.llm.quality_features import FeatureSets

# Fits normally converge in a few dozen iterations. Reaching this limit emits a warning.
_MAX_STEPS = 1_000
_TOLERANCE = 0.02
_L2_PENALTY = 0.01
# Minimum G statistic for a feature to be selected (a p-value of about 0.001).
_MIN_EVIDENCE = 11
_L1_PENALTY = 0.3
_INITIAL_ACTIVE_FEATURES = 128
_ROWS_PER_PRODUCT = 2_048


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, lasso: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression by damped Newton's method and return the weights, with the bias last.

    Each step replaces the `lasso` (L1) penalty with a quadratic upper bound. Empty input gives all-zero weights.
    """
    weights = np.zeros(inputs.shape[1] + 1)
    l1_penalties = np.append(np.full(inputs.shape[1], lasso), 0)
    for iteration in range(_MAX_STEPS):
        regularization = _L2_PENALTY + l1_penalties / (
            np.abs(weights) + 0.5**iteration + 1e-3
        )
        gradient = regularization * weights
        hessian = np.diag(regularization)
        for start in range(0, len(labels), _ROWS_PER_PRODUCT):
            batch, targets = (
                values[start : start + _ROWS_PER_PRODUCT] for values in (inputs, labels)
            )
            batch = np.column_stack([batch, np.ones(len(batch), bool)]).astype(
                np.float32
            )
            probs = sigmoid(batch @ weights.astype(np.float32))
            gradient += batch.T @ (probs - targets).astype(np.float32)
            batch *= np.sqrt(probs * (1 - probs))[:, None]
            hessian += batch.T @ batch
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < _TOLERANCE:
            return weights
    warnings.warn(
        f"A logistic fit has not converged in {_MAX_STEPS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on columns of held-out log-odds, with smoothed targets.

    Slopes are non-negative: a column with a negative slope would invert its own prediction, so it is dropped.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    is_active = np.ones(log_odds.shape[1], bool)
    while (weights := fit_logistic(log_odds * is_active, targets))[:-1].min() < 0:
        is_active[np.argmin(weights[:-1])] = False
    return weights


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean binary cross-entropy in nats, or 0 for empty input."""
    return float(
        np.logaddexp(0, log_odds * (1 - 2 * labels)).sum() / max(len(labels), 1)
    )


class LinearModel(NamedTuple):
    """A sparse linear model with one weight per entry of `features`, which is sorted in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, rows: FeatureSets) -> np.ndarray:
        matched = np.flatnonzero(
            np.isin(rows.features & 0xFFFF, self.features & 0xFFFF, kind="table")
        )
        matched = matched[np.isin(rows.features[matched], self.features)]
        weights = self.weights[np.searchsorted(self.features, rows.features[matched])]
        return self.bias + np.bincount(rows.owners[matched], weights, rows.n_rows)


class LogisticTrainer:
    """Trains models on row subsets of one sample, selecting the features that are predictive of each label."""

    def __init__(self, chunks: list[FeatureSets]):
        """Index the sample, keeping it in chunks so that temporary arrays stay small."""
        self._n_rows, self._parts = 0, []
        all_features = np.concatenate(
            [np.zeros(0, np.int32), *(chunk.features for chunk in chunks)]
        )
        all_features.sort()
        is_duplicate = ~is_run_start(all_features)
        self._features = all_features[is_duplicate & ~np.roll(is_duplicate, 1)]
        for chunk in chunks:
            feature_idx = np.searchsorted(self._features, chunk.features)
            in_vocab = np.append(self._features, 0)[feature_idx] == chunk.features
            in_vocab &= feature_idx < len(self._features)
            self._parts.append(
                (
                    (self._n_rows + chunk.owners[in_vocab]).astype(np.int32),
                    feature_idx[in_vocab].astype(np.int32),
                )
            )
            self._n_rows += chunk.n_rows

    def fit(self, labels: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        """Fit a model on the rows labelled 0 or 1 (not NaN) and return it with its log-odds for all rows.

        Forward selection adds features in rounds, most significant first. Many features are redundant, so
        later candidates must also pass a score test on the residuals. Selection continues until no candidate
        passes, with no cap on the number of features.
        """
        is_labeled = ~np.isnan(labels)
        test_stats = self._evidence(labels)
        is_candidate = test_stats >= _MIN_EVIDENCE
        selected = np.zeros(0, np.int64)
        significant = np.flatnonzero(is_candidate)
        while True:
            added = significant[
                np.argsort(-test_stats[significant], kind="stable")[
                    : max(_INITIAL_ACTIVE_FEATURES, len(selected))
                ]
            ]
            is_candidate[added], selected = False, np.union1d(selected, added)
            inputs = self._columns(selected)
            *weights, bias = fit_logistic(
                inputs[is_labeled], labels[is_labeled], _L1_PENALTY
            )
            model = LinearModel(self._features[selected], np.array(weights), bias)
            log_odds = np.einsum("rc,c->r", inputs, model.weights) + bias
            probs = sigmoid(log_odds)
            shrunk_gradients = np.maximum(
                np.abs(self._sums(np.nan_to_num(labels - probs))) - _L1_PENALTY, 0
            )
            test_stats = shrunk_gradients**2 / (
                self._sums(is_labeled * probs * (1 - probs)) + _L2_PENALTY
            )
            if not len(
                significant := np.flatnonzero(
                    is_candidate & (test_stats >= _MIN_EVIDENCE)
                )
            ):
                return model, log_odds

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum `values` over the rows that contain it."""
        sums = (
            np.bincount(feature_idx, values[row_idx], len(self._features))
            for row_idx, feature_idx in self._parts
        )
        return sum(sums, np.zeros(len(self._features)))

    def _columns(self, selected: np.ndarray) -> np.ndarray:
        column_idx = np.full(len(self._features), -1, np.int32)
        column_idx[selected] = np.arange(len(selected))
        inputs = np.zeros((self._n_rows, len(selected)), bool)
        for row_idx, feature_idx in self._parts:
            matched = np.flatnonzero(column_idx[feature_idx] >= 0)
            inputs[row_idx[matched], column_idx[feature_idx[matched]]] = True
        return inputs

    def _evidence(self, labels: np.ndarray) -> np.ndarray:
        """Compute the G statistic of each feature's 2x2 contingency table with the label."""

        def log_likelihood(*counts: np.ndarray) -> np.ndarray:
            total = np.maximum(sum(counts), 1)
            return sum(count * np.log(np.maximum(count, 1) / total) for count in counts)

        class_masks = [labels == label for label in (0, 1)]
        totals = [mask.sum() for mask in class_masks]
        n_present = np.zeros((2, len(self._features)), np.int64)
        for row_idx, feature_idx in self._parts:
            n_present += [
                np.bincount(feature_idx[mask[row_idx]], minlength=len(self._features))
                for mask in class_masks
            ]
        n_absent = [total - count for total, count in zip(totals, n_present)]
        return 2 * (
            log_likelihood(*n_present)
            + log_likelihood(*n_absent)
            - log_likelihood(*totals)
        )
