"""Shared utilities for training small classifiers on a bounded sample: sparse matrices and an optimizer."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, columns: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        """Build a matrix from per-row lists of column indices and values."""
        rows = pc.list_parent_indices(columns).to_numpy()
        return cls(
            len(columns),
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        sums = (
            np.bincount(self.rows, self.values * column[self.columns], self.n_rows)
            for column in matrix.T
        )
        return np.column_stack(list(sums))

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(n_columns, self.columns, self.rows, self.values)

    def squared(self) -> "SparseRows":
        """Return the element-wise square."""
        return SparseRows(self.n_rows, self.rows, self.columns, self.values**2)


def sample_minibatches(
    examples: pa.Table, batch_size: int, n_steps: int
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield reproducible random minibatches from a table of ``columns``, ``values`` and ``label``."""
    rng = np.random.default_rng(0)
    columns = examples["columns"].combine_chunks()
    values = examples["values"].combine_chunks()
    labels = examples["label"].to_numpy()
    for _ in range(n_steps):
        indices = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        yield SparseRows.of_lists(columns.take(indices), values.take(indices)), labels[
            indices
        ]


class AdaGrad:
    """Row-wise AdaGrad. Updates a matrix in place, decaying each row's learning rate as squared gradients accumulate."""

    def __init__(self, values: np.ndarray, rate: float, floor: float = 1e-4):
        self.values, self._rate = values, rate
        self._squares = np.full(len(values), floor)

    def step(self, gradient: np.ndarray) -> None:
        """Take one gradient descent step."""
        self._squares += np.mean(gradient**2, axis=1)
        self.values -= self._rates()[:, None] * gradient

    def shrink(self, penalties: float | np.ndarray) -> None:
        """Apply the group lasso proximal update after ``step``, which sets uninformative rows to exactly zero."""
        norms = np.maximum(np.linalg.norm(self.values, axis=1), np.finfo(float).tiny)
        self.values *= (np.maximum(0, norms - self._rates() * penalties) / norms)[
            :, None
        ]

    def shrink_together(self, penalty: float) -> None:
        """Like ``shrink``, but penalize the squared sum of row norms, so that only the largest rows stay nonzero."""
        norms = np.linalg.norm(self.values, axis=1)
        rates = self._rates()
        order = np.argsort(-norms / rates)
        self.shrink(
            np.max(
                penalty
                * np.cumsum(norms[order])
                / (1 + penalty * np.cumsum(rates[order])),
                initial=0,
            )
        )

    def _rates(self) -> np.ndarray:
        return self._rate / np.sqrt(self._squares)
