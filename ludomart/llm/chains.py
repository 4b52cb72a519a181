"""A classifier chain of sparse logistic regression models, fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np

# Minimum log-likelihood gain to select a feature. With thousands of features, some improve the fit by chance.
MIN_GAIN = 5.0
L2_PENALTY = 0.01
_INITIAL_WEIGHTS = (2.0, 5.0, 9.0)
_MAX_ITERATIONS = 24


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format. Entries may be in any order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def with_column(self, values: np.ndarray) -> "Features":
        num_rows, num_columns = self.shape
        new_entries = (np.arange(num_rows), np.full(num_rows, num_columns), values)
        return Features(
            *(np.concatenate(pair) for pair in zip(self, new_entries)),
            (num_rows, num_columns + 1)
        )


class CategoryClassifier(NamedTuple):
    """Logistic model for one category. Its trailing weights apply to the preceding categories' probabilities."""

    bias: float
    weights: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        return _sigmoid(self.bias + features.times(self.weights))


def fit_chain(
    features: Features, targets: np.ndarray, folds: np.ndarray, trusted: np.ndarray
) -> list[CategoryClassifier]:
    """Fit one classifier per column of ``targets``, which holds 0, 1, or NaN for missing labels.

    Each classifier is trained on the out-of-fold predictions of the preceding ones, because in-sample
    predictions are more accurate than those it will receive at inference time.
    ``trusted`` marks the features that bypass feature selection.
    """
    links = []
    for target in targets.T:
        is_labelled = ~np.isnan(target)
        links.append(fit_link(features, target, is_labelled, trusted))
        if len(links) < targets.shape[1]:
            oof_predictions = np.zeros(len(target))
            for fold in np.unique(folds):
                fold_model = fit_link(
                    features, target, is_labelled & (folds != fold), trusted
                )
                oof_predictions[folds == fold] = fold_model.probabilities(features)[
                    folds == fold
                ]
            features = features.with_column(oof_predictions)
            trusted = np.append(trusted, True)
    return links


def predict_chain(
    links: list[CategoryClassifier], features: Features
) -> list[np.ndarray]:
    predictions = []
    for classifier in links:
        predictions.append(classifier.probabilities(features))
        features = features.with_column(predictions[-1])
    return predictions


def fit_link(
    features: Features, target: np.ndarray, is_used: np.ndarray, trusted: np.ndarray
) -> CategoryClassifier:
    """Fit a stepwise logistic regression with non-negative weights on the rows selected by ``is_used``.

    Each iteration updates the weights by coordinate descent, then adds features that explain the residual error.
    """
    if not target[is_used].any():
        return CategoryClassifier(-np.inf, np.zeros(features.shape[1]))
    state = _FitState(features, target, is_used, trusted)
    for _ in range(_MAX_ITERATIONS):
        previous_predictions = _sigmoid(state.margins)
        state.descend()
        state.admit()
        if np.abs(_sigmoid(state.margins) - previous_predictions).max() < 0.005:
            break
    return CategoryClassifier(state.bias, state.weights)


class _FitState:
    """Training state for one classifier: the training entries sorted by column and each row's current margin."""

    def __init__(
        self,
        features: Features,
        target: np.ndarray,
        is_used: np.ndarray,
        trusted: np.ndarray,
    ):
        entry_indices = np.flatnonzero(is_used[features.rows])
        entry_indices = entry_indices[
            np.argsort(features.columns[entry_indices], kind="stable")
        ]
        self.rows = (np.cumsum(is_used) - 1)[features.rows[entry_indices]]
        self.columns = features.columns[entry_indices]
        self.values = features.values[entry_indices]
        self.target = target[is_used]
        self.bounds = np.searchsorted(self.columns, np.arange(len(trusted) + 1))
        self.bias = np.log(
            self.target.sum() / (len(self.target) - self.target.sum() + 0.5)
        )
        self.weights = np.zeros(len(trusted))
        self.is_active = trusted.copy()
        self.margins = np.full(len(self.target), self.bias)

    def descend(self) -> None:
        for column in np.flatnonzero(self.is_active):
            rows, values = self._column(column)
            delta = _newton_step(
                values, self.margins[rows], self.target[rows], self.weights[column]
            )
            self._move(column, max(delta, -self.weights[column]))
        delta = _newton_step(
            np.ones(len(self.target)), self.margins, self.target, self.bias
        )
        self.bias, self.margins = self.bias + delta, self.margins + delta

    def admit(self) -> None:
        """Select features greedily by gain, skipping any made mostly redundant by those just selected."""
        margins_and_targets = self.margins[self.rows], self.target[self.rows]
        entry_gains = (
            _log_likelihood_gains(weight * self.values, *margins_and_targets)
            for weight in _INITIAL_WEIGHTS
        )
        gains_by_weight = np.array(
            [
                np.bincount(self.columns, gains, len(self.weights))
                for gains in entry_gains
            ]
        )
        best_gains = np.where(self.is_active, 0, gains_by_weight.max(axis=0))
        for column in np.argsort(-best_gains, kind="stable")[
            : np.count_nonzero(best_gains >= MIN_GAIN)
        ]:
            (rows, values), weight = (
                self._column(column),
                _INITIAL_WEIGHTS[gains_by_weight[:, column].argmax()],
            )
            gain = _log_likelihood_gains(
                weight * values, self.margins[rows], self.target[rows]
            ).sum()
            if gain >= max(MIN_GAIN, best_gains[column] / 2):
                self.is_active[column] = True
                self._move(column, weight)

    def _column(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        column_slice = slice(self.bounds[column], self.bounds[column + 1])
        return self.rows[column_slice], self.values[column_slice]

    def _move(self, column: int, delta: float) -> None:
        rows, values = self._column(column)
        self.weights[column] += delta
        self.margins[rows] += delta * values


def _log_likelihood_gains(
    deltas: np.ndarray, margins: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the per-row log-likelihood gain from adding ``deltas`` to the margins."""
    return (
        target * deltas + np.logaddexp(0, margins) - np.logaddexp(0, margins + deltas)
    )


def _newton_step(
    values: np.ndarray, margins: np.ndarray, target: np.ndarray, weight: float
) -> float:
    """Return the Newton update for one weight, clipped to limit how far any row's margin can overshoot."""
    predictions = _sigmoid(margins)
    gradient = values @ (target - predictions) - L2_PENALTY * weight
    return min(
        max(
            gradient / (values**2 @ (predictions * (1 - predictions)) + L2_PENALTY),
            -2.0,
        ),
        2.0,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
