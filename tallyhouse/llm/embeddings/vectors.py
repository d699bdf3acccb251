"""Helpers for converting vector columns to L2-normalized, double-precision matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SQL predicate: ``embedding`` is not null, empty or all zeros, and every element is a finite number.
IS_VALID_EMBEDDING = """coalesce(
    forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(embedding, x -> x <> 0), false
)"""


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as a matrix of unit-norm rows. All vectors must be valid and have the same dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_rows_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    return (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    )
