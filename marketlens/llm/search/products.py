"""Exact inner products of integer vectors, and the best of them, inside a task."""

import numpy as np
import pyarrow as pa

# Marks an empty place among a query's best. Real scores are never lower than one above it.
NO_SCORE = np.iinfo(np.int64).min

_EXACT_IN_DOUBLES = 2.0**52


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector, with the shorter ones continued by zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The score of each row of `left` with each of `right`, the narrower continued by zeros.

    Doubles are used where they hold the result exactly, else unbounded integers. A score beyond
    the range of 64 bits counts as the end of that range.
    """
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    points = left.astype(np.float64), right.astype(np.float64)
    if (
        np.prod([np.linalg.norm(side, axis=1).max() for side in points])
        < _EXACT_IN_DOUBLES
    ):
        return (points[0] @ points[1].T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    return products.clip(NO_SCORE + 1, -(NO_SCORE + 1)).astype(np.int64)


def best_of(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores of each row in order, ties to the smaller id, and their ids."""
    order = np.lexsort((ids, ~scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
