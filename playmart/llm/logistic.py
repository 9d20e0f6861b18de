"""Logistic regression for samples that fit on a single machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with only the operations needed for fitting."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of ``dense`` appended on the right."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(
            np.append(self.rows, rows),
            np.append(self.columns, self.shape[1] + columns),
            np.append(self.values, dense[rows, columns]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float | np.ndarray,
) -> np.ndarray:
    """Return the weights that minimize logistic loss plus the L2 term ``penalty * weights**2 / 2``.

    Targets may be soft labels in [0, 1]. Uses Newton's method with conjugate gradients (Newton-CG)
    and a backtracking line search that halves each step until it lowers the loss.
    """
    transposed = features.transpose()

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        l2_term = weights @ (penalty * weights) / 2
        return np.sum(np.logaddexp(0, logits) - targets * logits) + l2_term

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        curvature = predicted * (1 - predicted)
        gradient = transposed @ (predicted - targets) + penalty * weights
        step = np.zeros_like(weights)
        residual = -gradient
        direction = -gradient
        for _ in range(50):
            residual_norm_sq = residual @ residual
            if residual_norm_sq <= 1e-3 * (gradient @ gradient):
                break
            hessian_product = (
                transposed @ (curvature * (features @ direction)) + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        current_loss = loss(weights)
        if -(gradient @ step) <= 1e-6 * (1 + current_loss):
            break
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights
