"""Logistic regression in NumPy, for the classifiers' small training sets."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pacelake.llm.arrays import lengths_to_offsets, row_sums


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass
class SparseRows:
    """A sparse binary matrix in coordinate (COO) format, with ones at (`rows`, `columns`), sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @cached_property
    def bounds(self) -> np.ndarray:
        """The offsets of each row in `columns` (the CSR index pointer)."""
        return lengths_to_offsets(np.bincount(self.rows, minlength=self.shape[0]))

    def transpose(self) -> "SparseRows":
        """Return the transposed matrix."""
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(self.columns[order], self.rows[order], self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return np.stack(
            [row_sums(column.take(self.columns), self.bounds) for column in dense.T],
            axis=1,
        )


@dataclass
class Logistic:
    """A multinomial logistic regression model, with a column of `weights` and a `bias` for each class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray | SparseRows,
        targets: np.ndarray,
        penalty: float,
        max_iter: int = 60,
    ) -> "Logistic":
        """Minimise the summed cross-entropy against `targets`, plus the L2 term `penalty` * sum(weights^2) / 2."""
        transposed = features.transpose()
        num_classes = targets.shape[1]

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:-num_classes].reshape(-1, num_classes)
            bias = params[-num_classes:]
            log_probs = log_softmax(features @ weights.astype(np.float32) + bias)
            errors = np.exp(log_probs) - targets
            grad = np.append(
                transposed @ errors.astype(np.float32) + penalty * weights,
                errors.sum(axis=0),
            )
            return penalty * (weights**2).sum() / 2 - (targets * log_probs).sum(), grad

        solution = _minimise_lbfgs(
            loss_and_grad, np.zeros((features.shape[1] + 1) * num_classes), max_iter
        )
        return cls(
            solution[:-num_classes].reshape(-1, num_classes), solution[-num_classes:]
        )

    def logits(self, features: np.ndarray | SparseRows) -> np.ndarray:
        """Return the class logits for each row of features."""
        return features @ self.weights + self.bias

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for a binary model."""
        return (
            features @ (self.weights[:, 1] - self.weights[:, 0])
            + self.bias[1]
            - self.bias[0]
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(grad, history)
        for _ in range(30):
            new_loss, new_grad = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(step, grad):
                break
            step = step / 2
        if loss - new_loss <= 1e-7 * abs(loss) or _dot(step, new_grad - grad) <= 0:
            break
        history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (the L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(1.0, _dot(grad, grad) ** 0.5)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, grad) / _dot(step, grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - _dot(grad_diff, grad) / _dot(step, grad_diff)) * step
    return grad


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead dominates for small vectors on a busy machine."""
    return np.einsum("i,i", a, b)
