"""Utilities for validating and sampling embeddings and processing them as NumPy matrices."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

# Maximum number of values (rows * dimension) in a vector sample.
MAX_SAMPLE_VALUES = 1 << 23


class VectorDataset(NamedTuple):
    """A DataFrame of ``vec_id`` and ``embedding``, with its fixed ``dimension`` and row ``count``."""

    rows: DataFrame
    dimension: int
    count: int


def filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> VectorDataset:
    """Keep rows with a non-null id and a finite, non-zero vector, dropping all other columns.

    Vectors must also match ``dimension``, which defaults to the most frequent one.
    """
    is_finite = forall("embedding", lambda x: isnotnull(x) & (F.abs(x) < float("inf")))
    valid_df = df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    dimension_counts = valid_df.groupBy(size("embedding").alias("dimension")).count()
    if dimension is not None:
        dimension_counts = dimension_counts.filter(col("dimension") == dimension)
    dimension, count = dimension_counts.orderBy(desc("count"), "dimension").first() or (
        dimension or 1,
        0,
    )
    return VectorDataset(
        valid_df.filter(size("embedding") == dimension), dimension, count
    )


def sample_vectors(
    vectors: VectorDataset, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly sample about ``max_rows`` vectors, never more, and return their ids and matrix."""
    max_rows = max(min(max_rows, MAX_SAMPLE_VALUES // vectors.dimension), 1)
    hash_bucket = pmod(
        xxhash64(lit(seed), "vec_id", "embedding"), lit(max(vectors.count, 1))
    )
    candidates = vectors.rows.filter(hash_bucket < 2 * max_rows + 64).orderBy(
        hash_bucket, "vec_id", "embedding"
    )
    sample = candidates.limit(max_rows).toArrow()
    matrix = to_matrix(sample["embedding"].combine_chunks(), vectors.dimension)
    return sample["vec_id"].to_numpy(), matrix


def to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert an Arrow array of embeddings to a float64 matrix with one vector per row."""
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first to avoid overflow or underflow when squaring."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows, subject to rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
