"""Whitening of embeddings: project them on the leading directions of their covariance, with unit variance along each.

Tasks add up the centred covariance, a matrix whose size depends on the
vectors' length only. Its leading eigenpairs are found on that matrix: Householder
reflections make it tridiagonal, bisection on Sturm counts gives the eigenvalues,
and inverse iteration the eigenvectors. They then go to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stratum.llm.vectors import common_length, matrix_of, usable
from stratum.session import ship_code

EPS = np.finfo(float).eps


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to ``matrix``, and the orthogonal change of basis."""
    a, basis = matrix.copy(), np.eye(len(matrix))
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[i + 1:, i:] -= 2 * np.outer(v, v @ a[i + 1:, i:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            basis[:, i + 1:] -= 2 * np.outer(basis[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Number of eigenvalues below each point: the negative terms of the Sturm sequence there."""
    least = EPS * EPS * max(1e-300, np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    term, below = np.inf, 0
    for d, e in zip(diagonal, np.append(0, beside)):
        term = d - points - e * e / term
        term = np.where(np.abs(term) < least, -least, term)
        below = below + (term < 0)
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection of the interval that holds them all."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # as many eigenvalues are at or below the sought one
    for _ in range(110):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def solve_tridiagonal(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solution of a symmetric tridiagonal system by elimination with row exchanges; pivots count as ``least`` at least."""
    n, x = len(diagonal), right.copy()
    rows = np.zeros((n, 3))  # pivot and the two entries after it
    now = np.array([diagonal[0], beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        following = np.array([beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < n else 0.0])
        if abs(following[0]) > abs(now[0]):
            now, following = following, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < least:
            now[0] = least
        factor = following[0] / now[0]
        rows[i] = now
        x[i + 1] -= factor * x[i]
        now = np.array([following[1] - factor * now[1], following[2] - factor * now[2], 0.0])
    rows[-1] = now if abs(now[0]) >= least else (least, 0, 0)
    for i in reversed(range(n)):
        x[i] = (x[i] - rows[i, 1:1 + min(2, n - 1 - i)] @ x[i + 1:i + 3]) / rows[i, 0]
        if abs(x[i]) > 1e200:
            x /= abs(x[i])  # only the direction counts
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Eigenvectors of close eigenvalues are made orthogonal to each other after
    each step of inverse iteration, so equal eigenvalues get independent ones.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, beside, basis = householder(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, count)
    size = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    rng, vectors, start = np.random.default_rng(7), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            start = i
        vector = rng.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_tridiagonal(diagonal - value, beside, vector / np.linalg.norm(vector), EPS * size)
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in vectors[start:]:
                    vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    return values * scale, np.array(vectors) @ basis.T


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over blocks of the only column's vectors.

    Each task adds up its own blocks; the tasks' arrays are then added by position.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(matrix_of(batch.column(0))).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["position", "amount"])

    sums = vectors.mapInArrow(add, "position long, amount double").groupBy("position").agg(F.sum("amount")).collect()
    return np.array([amount for _, amount in sorted(map(tuple, sums))])


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance matrix (by that number) of the only column's vectors, all of one length and at least one.

    Vectors are centred before they are multiplied. The sums of whole numbers are exact up to 2^53.
    """
    totals = added_up(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(totals[-1]), totals[:-1]
    products = added_up(vectors, lambda x: (x - sums / n).T @ (x - sums / n))
    return n, sums, products.reshape(len(sums), -1) / n


@dataclass
class Whitening:
    """Number and sums of the fitted vectors, and the leading components with the variance along each."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def spread(self) -> int:
        """Number of components along which the vectors differ by more than rounding."""
        return int((self.variances > 1e-12 * self.total_variance).sum())


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors of ``column``, repeated ones included.

    Vectors that are null, empty or hold null or non-finite components teach
    nothing, nor do those of another length than the most common one (the
    longer of two equally common). None without usable vectors.
    """
    ship_code(vectors.sparkSession)
    rows = vectors.filter(usable(column)).select(F.col(column).cast("array<double>").alias("vector"))
    length = common_length(rows, "vector")
    if not length:
        return None
    n, sums, matrix = covariance(rows.filter(F.size("vector") == length))
    variances, directions = leading_eigenpairs(matrix, min(components, len(matrix)))
    return Whitening(n, sums, np.maximum(variances, 0), directions, float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with the whitened form of ``column`` as a new column ``into``; other columns stay as they are.

    Null for vectors that could not be fitted (see ``fit_whitening``). A component
    along which all vectors agree has no unit variance to scale to: its entry is null.
    """
    if model is None:
        return vectors.withColumn(into, F.lit(None).cast("array<double>"))
    ship_code(vectors.sparkSession)
    n, sums, spread = model.n, model.sums, model.spread
    projection = (model.components[:spread] / np.sqrt(model.variances[:spread, None])).T
    missing = len(model.components) - spread

    @F.arrow_udf(ArrayType(DoubleType()))
    def project(rows: pa.Array) -> pa.Array:
        found = iter(((matrix_of(rows) * n - sums) / n @ projection).tolist() if rows.null_count < len(rows) else ())
        return pa.array([next(found) + [None] * missing if valid else None for valid in rows.is_valid().to_pylist()], pa.list_(pa.float64()))

    fits = usable(column) & (F.size(column) == len(sums))
    return vectors.withColumn(into, project(F.when(fits, F.col(column).cast("array<double>"))))


def identity_error(whitened: DataFrame, model: Whitening | None, column: str = "whitened") -> float | None:
    """Largest absolute difference between the covariance of whitened vectors and the identity."""
    if model is None or not model.spread:
        return None
    rows = whitened.filter(F.col(column).isNotNull()).select(F.slice(column, 1, model.spread).alias("vector"))
    return float(np.abs(covariance(rows)[2] - np.eye(model.spread)).max())
