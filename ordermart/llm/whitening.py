"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors X are factored as Q R with orthonormal Q: each pass over the data
adds up the Gram matrix of X after triangular solves with the factors found so far, and
its Cholesky factor becomes the next one. A small shift keeps the first factor
invertible. The singular values and right singular vectors of the composed factor R are those of X, and more
exact than eigenvectors of a covariance matrix would be. Only sums of one row for each
dimension leave the tasks.

Each different vector counts once in the fit, so copies do not bend the axes. Vectors that are
NULL, of another length than most, or with NULL or infinite components take no part.
Directions in which the vectors do not vary have no component; without two different
vectors there is none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.vectors import is_complete, matrix, usual_length
from ordermart.sources.scratch import stored

PASSES = 3
FLAT = 1e-10  # part of the largest deviation below which a direction counts as constant


def _summed(rows: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of ``measure``, which turns some rows of vectors into a matrix.

    Each task sends one matrix. Their sums are formed row by row, spread over tasks.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch.column(0), length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["row", "part"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[row] = sums.get(row, 0) + part.values.to_numpy()
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], ["row", "part"])

    kind = "row int, part array<double>"
    parts = rows.mapInArrow(measured, kind).repartition("row").mapInArrow(added, kind)
    return np.array([r["part"] for r in parts.orderBy("row").collect()])


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, one column after another."""
    solved = np.empty_like(rows)
    for k in range(len(upper)):
        solved[:, k] = (rows[:, k] - solved[:, :k] @ upper[:k, k]) / upper[k, k]
    return solved


def triangular_factor(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R equal to ``gram``, or close to it where that has no Cholesky factor."""
    size = len(gram)
    shift = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # vectors that do not fill all dimensions
            pass
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(size)).T


def symmetric_root(gram: np.ndarray) -> np.ndarray:
    """S with S'S equal to ``gram``, which may be singular."""
    values, vectors = np.linalg.eigh(gram)
    return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of ``count`` different vectors, largest variance first."""

    count: int
    sums: np.ndarray  # by dimension; exact for whole numbers below 2**53
    components: np.ndarray  # (component, dimension), unit vectors
    variances: np.ndarray
    explained: np.ndarray  # share of the variance of all dimensions
    identity_error: float  # largest deviation of the whitened vectors' covariance from the identity

    def project(self, rows: np.ndarray) -> np.ndarray:
        centred = rows - self.sums / max(self.count, 1)
        return centred @ self.components.T / np.sqrt(self.variances)

    def whitened(self, vector: Column) -> Column:
        """Whitened coordinates (array of double) of each vector; NULL for vectors that take no part."""
        length = len(self.sums)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return pa.array(list(self.project(matrix(vectors, length))), pa.list_(pa.float64()))

        usable = is_complete(vector, length)
        known = F.when(usable, vector.cast("array<double>")).otherwise(F.lit([0.0] * length).cast("array<double>"))
        return F.when(usable, project(known))


def fit_whitening(rows: DataFrame, vector_col: str, components: int | None = None) -> Whitening:
    """Fit on each different vector of ``rows`` once; keep ``components`` (default: all that vary)."""
    length = usual_length(rows, vector_col)
    usable = rows.where(is_complete(F.col(vector_col), length)).select(vector_col)
    different = stored(usable.distinct(), "different-vectors")
    moments = _summed(different, length, lambda x: np.append(len(x), x.sum(0))[None])
    if not len(moments):
        return Whitening(0, np.zeros(length), np.empty((0, length)), np.empty(0), np.empty(0), 0.0)
    count, sums = int(moments[0][0]), moments[0][1:]
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = x - sums / count
        for factor in factors:
            x = solve_rows(x, factor)
        return x.T @ x

    composed = np.eye(length)
    for k in range(PASSES):
        found = _summed(different, length, gram)
        if not found.any():  # a single vector
            return Whitening(count, sums, np.empty((0, length)), np.empty(0), np.empty(0), 0.0)
        last = k == PASSES - 1
        factor = symmetric_root(found) if last else triangular_factor(found, count, shifted=k == 0)
        composed = factor @ composed
        factors.append(factor)
    _, deviations, axes = np.linalg.svd(composed)
    kept = int((deviations > FLAT * deviations[0]).sum())
    kept = kept if components is None else min(kept, components)
    variances = deviations**2 / count
    model = Whitening(count, sums, axes[:kept], variances[:kept], variances[:kept] / variances.sum(), 0.0)

    def covariance(x: np.ndarray) -> np.ndarray:
        z = model.project(x)
        return z.T @ z / count

    error = float(np.abs(_summed(different, length, covariance) - np.eye(kept)).max())
    return Whitening(count, sums, model.components, model.variances, model.explained, error)
