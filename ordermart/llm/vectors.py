"""Checks and rounding of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usual_length(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the smaller one of equally frequent lengths; 0 without vectors."""
    lengths = rows.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    return most["length"] if most else 0


def is_complete(vector: Column, length: int) -> Column:
    """Whether a vector has ``length`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == length) & finite, F.lit(False))


def whole_steps(vector: Column, steps: int) -> Column:
    """Components as whole numbers of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors without NULLs as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
