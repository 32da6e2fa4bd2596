"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_finite(vector: Column) -> Column:
    """Check that no component is null, infinite or NaN. Return null for a null vector."""
    return forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))


def is_finite_nonzero(vector: Column) -> Column:
    """Check that the vector is finite and has at least one non-zero component."""
    return is_finite(vector) & exists(vector, lambda x: x != 0)


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
