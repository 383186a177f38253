"""Helpers for validating, hashing and normalizing embeddings and converting them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exists, forall, lit, xxhash64


def is_valid_vector(vector_col: str) -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    all_finite = forall(
        vector_col, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return coalesce(
        all_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def vector_digest(vector_col: str) -> Column:
    """Compute a 128-bit hash that can be shuffled in place of the full vector."""
    return array(*[xxhash64(lit(salt), vector_col) for salt in range(2)])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
