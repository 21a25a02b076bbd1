"""Sparse logistic regression with counterfactual logit pairing, fitted by coordinate descent.

The objective is the log loss of the labelled rows, plus ``pairing`` times half the squared logit
difference between each row and its counterfactuals (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019), plus an elastic-net penalty on the weights. Weights are
constrained to be non-negative, so harmless words never offset harmful ones.
"""

from dataclasses import dataclass

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets, sigmoid

_MAX_SWEEPS = 500
_NEW_FEATURES_PER_SWEEP = 16
_TOLERANCE = 2e-3
# L1 penalty on the sum of the weights, and L2 penalty on half the sum of their squares.
_LASSO, _RIDGE = 0.01, 0.02
# Keeps the bias finite if all labels are equal.
_BIAS_RIDGE = 1e-3


@dataclass(frozen=True)
class SparseColumns:
    """A sparse matrix stored as its non-zero entries, sorted by column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        shape: tuple[int, int],
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> "SparseColumns":
        """Build a matrix from coordinate (COO) entries. Coordinates must be unique."""
        order = np.argsort(columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(columns, minlength=shape[1]))
        return cls(shape[0], rows[order], columns[order], values[order], offsets)

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of one column."""
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.rows[entries], self.values[entries]

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by the vector ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], len(self.offsets) - 1
        )


def fit_paired_logistic(
    features: SparseColumns, targets: np.ndarray, changes: SparseColumns, pairing: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Each row of ``changes`` is a counterfactual minus its original."""
    weights = np.zeros(len(features.offsets) - 1)
    bias = float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))
    logits, logit_gaps = np.full(len(targets), bias), np.zeros(changes.n_rows)

    def update_weight(index: int) -> float:
        """Apply a clipped Newton step to one weight and return the step's magnitude."""
        (rows, values), (pairs, differences) = features.column(index), changes.column(
            index
        )
        scores = sigmoid(logits[rows])
        gradient = values @ (scores - targets[rows]) + pairing * (
            differences @ logit_gaps[pairs]
        )
        gradient += _LASSO + _RIDGE * weights[index]
        hessian = values**2 @ (scores * (1 - scores)) + pairing * (
            differences @ differences
        )
        step = max(np.clip(-gradient / (hessian + _RIDGE), -1, 1), -weights[index])
        weights[index] += step
        logits[rows] += step * values
        logit_gaps[pairs] += step * differences
        return abs(step)

    for _ in range(_MAX_SWEEPS):
        gradients = features.weighted_sums(sigmoid(logits) - targets) + _LASSO
        gradients += pairing * changes.weighted_sums(logit_gaps)
        candidates = np.flatnonzero((weights == 0) & (gradients < 0))
        new_features = candidates[
            np.argsort(gradients[candidates], kind="stable")[:_NEW_FEATURES_PER_SWEEP]
        ]
        max_step = max(
            map(update_weight, [*np.flatnonzero(weights), *new_features]), default=0
        )

        scores = sigmoid(logits)
        gradient = (scores - targets).sum() + _BIAS_RIDGE * bias
        step = float(np.clip(-gradient / (scores @ (1 - scores) + _BIAS_RIDGE), -1, 1))
        bias += step
        logits += step
        if max(max_step, abs(step)) < _TOLERANCE:
            break
    return weights, bias
