"""Vectors in array columns: which of them can be used, and whole batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Whether the vector is there and every entry is a finite number."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def longest(table: DataFrame, column: str) -> int:
    """Entries of the longest vector; 0 without any."""
    return max(table.agg(F.max(F.size(column))).first()[0] or 0, 0)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per vector; a shorter vector ends in zeros."""
    lengths = np.asarray(pc.list_value_length(vectors), np.int64)
    values = np.asarray(vectors.flatten(), np.float64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
