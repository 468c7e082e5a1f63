"""Vectors as array columns, and as matrices inside a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from millwright.functions.values import is_true


def is_finite_vector(name: str) -> Column:
    """True for a vector that is not null and has no null, NaN or infinite component."""
    return is_true(
        forall(name, lambda component: F.abs(component.cast("double")) < math.inf)
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """One row of doubles per vector. Short vectors are filled up with zeros."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    is_given = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_given] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows that are not zero, scaled to length 1 without overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
