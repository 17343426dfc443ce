"""Numerical routines for models that are fitted on a bounded sample."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmart.llm.support.arrays import row_sizes

SPARSE_VECTOR = "struct<indices: array<int>, values: array<float>>"


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    rate: float,
):
    """Run Adam with a learning rate that decays linearly to zero, and return the final parameters."""
    params = initial_params.astype(np.float64)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= rate * (1 - step / n_steps) * direction
    return params


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, vectors: pa.ChunkedArray, n_columns: int) -> "SparseRows":
        """Build a matrix from a column of type `SPARSE_VECTOR`."""
        indices, values = vectors.combine_chunks().flatten()
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), row_sizes(indices))
        return cls(
            rows,
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            (len(vectors), n_columns),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `vector`."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        ).astype(float)
