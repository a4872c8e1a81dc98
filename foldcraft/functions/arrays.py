"""Expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hot_encode(index: Column, length: int, off_value: int = 0) -> Column:
    """Return ``length`` integers with 1 at the 0-based ``index`` and ``off_value`` elsewhere; null for a null index."""
    padding = F.array_repeat(F.lit(off_value), length - 1)
    return F.slice(
        F.concat(padding, F.array(F.lit(1)), padding), length - index, length
    )


def arg_max(values: Column) -> Column:
    """Return the 0-based index of the largest element. Ties resolve to the first occurrence."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def has_no_null(values: Column) -> Column:
    """Return true if an array of non-negative numbers contains no nulls.

    For an absent value, ``array_contains`` returns null exactly when the array contains a null. Unlike ``exists``, it
    supports code generation, which matters for arrays with thousands of pixels.
    """
    return F.array_contains(values, F.lit(-1).cast("tinyint")).isNotNull()


def arrow_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(vectors[0]))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths).cumsum(dtype=np.int32), pa.array(values)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def map_vectors(
    vectors: Column, function: Callable[[np.ndarray], np.ndarray], returns: str
) -> Column:
    """Apply a vectorized NumPy function to Arrow batches of equal-length arrays.

    ``function`` takes a matrix with one row per input row and returns a vector (``returns="double"``) or another
    matrix (``returns="array<double>"``).
    """

    def apply(batch):
        result = function(arrow_to_matrix(batch))
        return pa.array(result) if result.ndim == 1 else matrix_to_arrow(result)

    return F.arrow_udf(apply, returns)(vectors)
