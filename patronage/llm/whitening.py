"""Whitening of embeddings: uncorrelated directions of unit variance, strongest first.

The scatter of the centred vectors is factored by pivoted Cholesky. Jacobi rotations then make the
columns of the triangular factor orthogonal: the squared norms of the columns are the eigenvalues
of the scatter, and the normalised columns its eigenvectors. Only matrices of the vectors' own
dimension reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(float).eps
MAX_SWEEPS = 60


@dataclass
class Whitening:
    """A fitted whitening.

    ``sums`` are the sums of each dimension over all ``n`` vectors. ``components`` holds one unit
    eigenvector per column, ``variances`` their eigenvalues, falling, and ``total`` is the variance
    over all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, which is taken off in two parts so that large offsets cost no digits."""
        whole = np.rint(self.sums / max(self.n, 1))
        return (vectors - whole) - (self.sums - whole * self.n) / max(self.n, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors, one column per component."""
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L' = ``matrix``, positive semi-definite, and as many columns as its rank.

    The row with the largest remainder comes first at each step; with rows in that order, L is lower triangular.
    """
    size = len(matrix)
    rest = np.diag(matrix).astype(float)
    least = size * EPSILON * max(rest.max(initial=0.0), 0.0)
    factor = np.zeros((size, size))
    done = np.zeros(size, dtype=bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(done, -1.0, rest)))
        if done[pivot] or rest[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[done] = 0.0
        factor[:, k] = column
        rest = rest - column ** 2
        done[pivot] = True
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate the columns of ``factor`` until they are orthogonal; their outer products still add up to the same.

    Each sweep meets every pair of columns once, in rounds of disjoint pairs that are rotated together.
    """
    columns = np.array(factor, dtype=float)
    rank = columns.shape[1]
    order = np.arange(rank + rank % 2)
    for _ in range(MAX_SWEEPS if rank > 1 else 0):
        worst = 0.0
        for _ in range(len(order) - 1):
            a, b = order[:len(order) // 2], order[:len(order) // 2 - 1:-1]
            real = (a < rank) & (b < rank)
            a, b = a[real], b[real]
            left, right = columns[:, a], columns[:, b]
            norm_a, norm_b = (left ** 2).sum(axis=0), (right ** 2).sum(axis=0)
            dot = (left * right).sum(axis=0)
            cosine = np.abs(dot) / np.sqrt(norm_a * norm_b)
            worst = max(worst, float(cosine.max()))
            turn = cosine > EPSILON
            zeta = np.where(turn, norm_b - norm_a, 0.0) / np.where(turn, 2 * dot, 1.0)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            columns[:, a], columns[:, b] = cos * left - sin * right, sin * left + cos * right
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst <= 4 * len(columns) * EPSILON:
            break
    return columns


def _usable(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors without NULL or non-finite entries: their places and, as rows, themselves; once per length."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = flat[np.repeat(lengths == length, lengths)].reshape(len(rows), length)
        finite = np.isfinite(matrix).all(axis=1)
        yield rows[finite], matrix[finite]


def _summed(vectors: DataFrame, column: str, part) -> dict[int, np.ndarray]:
    """Per vector length, the sum over all tasks of ``part(matrix)``, a flat array."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _usable(batch.column(0)):
                length = matrix.shape[1]
                totals[length] = totals.get(length, 0.0) + part(matrix)
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), length)), pa.array(np.arange(len(total))), pa.array(total)],
                ["length", "at", "value"])

    entries = vectors.select(F.col(column).cast("array<double>")).mapInArrow(
        add_up, "length long, at long, value double")
    rows = entries.groupBy("length", "at").agg(F.sum("value").alias("value")).orderBy("length", "at").toArrow()
    length, value = rows["length"].to_numpy(), rows["value"].to_numpy()
    return {int(n): value[length == n] for n in np.unique(length)}


def _scatter(vectors: DataFrame, column: str, length: int, shift) -> np.ndarray:
    """Sum of the outer products of all vectors of one length after ``shift``."""
    def part(matrix: np.ndarray) -> np.ndarray:
        moved = shift(matrix)
        return (moved.T @ moved).ravel()

    flat = _summed(vectors.where(F.size(column) == length), column, part)[length]
    size = int(np.sqrt(len(flat)))
    return flat.reshape(size, size)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Fit a whitening to all vectors in ``column``.

    Vectors that are NULL or empty, hold a NULL or non-finite entry, or don't have the most frequent length (the
    greater one among equals) are left out. Repeated rows weigh as often as they occur. There are at most
    ``components`` components, and fewer where the vectors vary in fewer directions; so equal vectors, a single one
    or none give no component.
    """
    by_length = _summed(vectors, column, lambda m: np.append(m.sum(axis=0), len(m)))
    length = max(by_length, key=lambda n: (by_length[n][-1], n), default=0)
    if not length or not by_length[length][-1]:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    *sums, n = by_length[length]
    model = Whitening(int(n), np.array(sums), np.empty((length, 0)), np.empty(0), 0.0)
    covariance = _scatter(vectors, column, length, model.centred) / model.n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns ** 2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    units = columns[:, order] / np.sqrt(variances[order])
    signs = np.sign(units[np.argmax(np.abs(units), axis=0), np.arange(units.shape[1])])
    return Whitening(model.n, model.sums, units * signs, variances[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The vectors that a fit to ``vectors`` (vec_id, ``column``) takes, with an entry of ``whitened`` per component.

    Returns vec_id, ``column`` and whitened.
    """
    rows = vectors.select("vec_id", column)
    id_type, vector_type = (f.dataType.simpleString() for f in rows.schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, matrix in _usable(batch.column(1)):
                if matrix.shape[1] != len(model.sums):
                    continue
                white = model.apply(matrix)
                bounds = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                kept = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(white.ravel()))],
                    ["vec_id", "vector", "whitened"])

    return rows.mapInArrow(convert, f"vec_id {id_type}, `{column}` {vector_type}, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest difference between the whitened vectors' covariance and the identity; 0 without components."""
    if not len(model.variances):
        return 0.0
    covariance = _scatter(vectors, column, len(model.sums), model.apply) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())
