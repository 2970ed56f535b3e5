"""Whitening of embeddings by principal components.

The covariance is factorised by Cholesky steps with pivoting, and one-sided
Jacobi rotations make the columns of the triangular factor orthogonal. Their
squared norms are the eigenvalues and the scaled columns the components, small
ones to full precision too, because the covariance itself is never rotated.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.vectors import added_up, blocks, is_usable, lists, matrix

SCALE, OFFSET = 64, 1_000_000
MAX_SIZE = float(1 << 40)
PARTS = 32
EPSILON = np.finfo(np.float64).eps


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with matrix = L L', where the rows of L, in the order of the pivots, form a lower triangle.

    L has as many columns as the matrix has rank, to rounding.
    """
    rest, d = matrix.astype(np.float64), len(matrix)
    factor, free = np.zeros((d, d)), np.ones(d, bool)
    least = d * EPSILON * max(np.diag(rest).max(initial=0.0), 0.0)
    for k in range(d):
        pivot = int(np.argmax(np.where(free, np.diag(rest), -np.inf)))
        if rest[pivot, pivot] <= least:
            return factor[:, :k]
        free[pivot] = False
        factor[pivot, k] = np.sqrt(rest[pivot, pivot])
        factor[free, k] = rest[free, pivot] / factor[pivot, k]
        rest -= np.outer(factor[:, k], factor[:, k])
    return factor


def _tournament(r: int):
    """Pairs of columns in r - 1 rounds (r for an odd r): each pair meets once, no column twice in a round."""
    ring = list(range(r + r % 2))
    for _ in range(len(ring) - 1):
        pairs = [(ring[i], ring[-1 - i]) for i in range(len(ring) // 2)]
        yield np.array([p for p in pairs if max(p) < r], int).reshape(-1, 2).T
        ring = [ring[0], ring[-1], *ring[1:-1]]


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to each other (one-sided Jacobi)."""
    g = factor.copy()
    for _ in range(max_sweeps):
        turned = False
        for p, q in _tournament(g.shape[1]):
            a, b = g[:, p], g[:, q]
            alpha, beta, gamma = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(gamma) > EPSILON * np.sqrt(alpha * beta)
            if not turn.any():
                continue
            turned = True
            zeta = np.divide(beta - alpha, 2 * gamma, out=np.zeros_like(gamma), where=turn)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.sqrt(1 + zeta * zeta)), 0.0)
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            sine = cosine * tangent
            g[:, p], g[:, q] = cosine * a - sine * b, sine * a + cosine * b
        if not turned:
            break
    return g


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding, largest first, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns * columns).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


@dataclass
class Whitening:
    """What is needed to whiten vectors: their number, sums, eigenvalues, components (as columns) and total variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total: float

    def deviations(self, whole: np.ndarray) -> np.ndarray:
        """n times each vector less the sums: whole numbers, exact."""
        if self.n * float(np.abs(whole).max(initial=0)) < 2.0 ** 62:
            return self.n * whole - self.sums.astype(np.int64)
        return self.n * whole.astype(object) - self.sums

    def whiten(self, whole: np.ndarray) -> np.ndarray:
        centred = self.deviations(whole).astype(np.float64) / self.n
        return centred @ (self.components / np.sqrt(self.values))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(64 c) + 1,000,000 of each entry c."""
    scaled = np.floor(SCALE * vectors.astype(np.float64))
    if np.abs(scaled).max(initial=0) > MAX_SIZE:
        raise ValueError("an entry of a vector is too large for exact sums")
    return scaled.astype(np.int64) + OFFSET


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and vector of the finite vectors that have the most frequent length, the longer of equals."""
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return vectors.where(is_usable(vector, sizes["d"] if sizes else 0)).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))


def _second_moments(vectors: DataFrame, turned, width: int) -> np.ndarray:
    """Sum of the outer products of ``turned(whole numbers)`` over all vectors.

    Each task adds up its own; a few tasks add up theirs, so the driver gets ``PARTS`` matrices at most.
    """
    def products(batches):
        total = np.zeros((width, width))
        for b in blocks(batches):
            rows = turned(whole_numbers(matrix(b.column("vector"))))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([lists(total.reshape(1, -1))], ["products"])

    def add(batches):
        total = np.zeros(width * width)
        for b in blocks(batches, 64):
            total += matrix(b.column("products")).sum(0)
        yield pa.RecordBatch.from_arrays([lists(total.reshape(1, -1))], ["products"])

    parts = vectors.mapInArrow(products, "products array<double>").repartition(PARTS).mapInArrow(add, "products array<double>")
    return np.sum([r["products"] for r in parts.collect()], axis=0).reshape(width, width)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on all rows of ``usable_vectors``; None where these do not differ."""
    def sums(batches):
        total = 0
        for b in blocks(batches):
            whole = whole_numbers(matrix(b.column("vector")))
            total = total + np.r_[len(whole), whole.sum(0)]
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([lists(total[None])], ["sums"])

    found = added_up(vectors.mapInArrow(sums, "sums array<long>"), [], "sums")
    if not found:
        return None
    n, *totals = found[()]
    d = len(totals)
    centred = Whitening(n, np.array(totals, object), np.ones(d), np.eye(d), 0.0)
    covariance = _second_moments(vectors, centred.whiten, d) / n
    values, components = principal_components(covariance)
    return Whitening(n, centred.sums, values, components, float(np.trace(covariance))) if len(values) else None


def whiten_vectors(vectors: DataFrame, components: int, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Whitening | None, float]:
    """(vec_id, deviation, whitened) of each usable vector, the fit, and how far the result is from white.

    ``whitened`` lists the first ``components`` components, or as many as the
    vectors have dimensions in which they differ. ``deviation`` is the exact sum
    of (n x - S)^2 over the dimensions. The last value is the largest absolute
    entry of the covariance of the result minus the identity. Null vectors, those with null, NaN or
    infinite entries and those of a rarer length are left out; repeated rows all
    count. With fewer than two different vectors there are no rows.
    """
    usable = usable_vectors(vectors, vec_id, vector)
    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    fit = fit_whitening(usable)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema), None, 0.0
    fit.values, fit.components = fit.values[:components], fit.components[:, :components]
    width = len(fit.values)
    error = float(np.abs(_second_moments(usable, fit.whiten, width) / fit.n - np.eye(width)).max())

    def convert(batches):
        for b in blocks(batches):
            whole = whole_numbers(matrix(b.column("vector")))
            deviations = fit.deviations(whole)
            if float(np.abs(deviations).max()) ** 2 * whole.shape[1] < 2.0 ** 62:
                squares = pa.array((deviations * deviations).sum(1)).cast(pa.decimal128(38, 0))
            else:
                squares = pa.array([Decimal(x) for x in (deviations.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), squares, lists(fit.whiten(whole))], ["vec_id", "deviation", "whitened"])

    return usable.mapInArrow(convert, schema), fit, error
