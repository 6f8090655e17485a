"""Vectors as integers: which rows can take part, and their components as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components stay below this, so that sums of products fit into 64 bits.
_MOST = 1 << 26


def usable(vector: str) -> Column:
    """Whether the array column ``vector`` has components, all of them finite numbers."""
    column = F.col(vector)
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return column.isNotNull() & (F.size(column) > 0) & finite


def integer_rows(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for each component x; one row per vector, all of one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if flat.size % max(1, len(vectors)) or len(np.unique(vectors.value_lengths().to_numpy())) > 1:
        raise ValueError("the vectors differ in length")
    scaled = np.floor(scale * flat)
    if flat.size and np.abs(scaled).max() >= _MOST:
        raise ValueError(f"components must be below {_MOST // scale} for a scale of {scale}")
    return scaled.astype(np.int64).reshape(len(vectors), -1)
