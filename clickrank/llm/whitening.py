"""Whiten vectors: uncorrelated coordinates of variance 1 along the directions in which they vary most.

Components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows
X.  It goes back and forth between directions V and rows' projections U: X v
gives the next u, Xᵀu the next v, each made orthogonal to all before it.  In
these bases X is a small bidiagonal matrix, whose singular values and vectors
yield the deviations along the components and the components.

Two things keep it cheap for very many rows:

- It advances by a block of directions at a time (bidiagonal then means blocks).
  So it reads the rows once per block, and finds directions of equal variance,
  which a single start vector would miss.
- U has as many rows as X.  Each of its columns is X w for a short vector w, so
  w is kept instead.  A task computes its rows of X w and at once adds up
  their part of Xᵀ(X w), which also gives all products within U.

Vectors are integers, so means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.storage import store
from clickrank.llm.vectors import sum_over_vectors, usable_vectors, vector_chunks

CONVERGED = 1e-14  # relative to the largest singular value
NO_VARIANCE = 1e-7  # directions with a smaller share of the largest deviation count as constant
LARGEST_NUMBER = 2**40


@dataclass(frozen=True)
class Whitening:
    """``components`` has one unit vector per column, ``variances`` falls; ``sums`` and ``count`` give the mean."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        return self.numerators(matrix).astype(np.float64) / self.count

    def numerators(self, matrix: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, exactly."""
        if self.count * LARGEST_NUMBER >= 2**62:
            matrix = matrix.astype(object)
        return matrix * self.count - self.sums

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ (self.components / np.sqrt(self.variances))


def fixed_point(rows: DataFrame, vector_column: str, scale: int, shift: int) -> DataFrame:
    """``rows`` with ``floor(scale * c) + shift`` for every component c of their vectors."""
    name = f"`{vector_column}`"
    whole = F.forall(name, lambda c: F.abs(c) * scale <= LARGEST_NUMBER - abs(shift))  # not so for null, NaN and infinity
    integers = F.transform(name, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + shift)
    return rows.withColumn(vector_column, F.when(whole, integers))


def _orthogonal(block: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Orthonormal columns that span what ``block`` adds to the orthonormal ``others``."""
    for _ in range(2):
        for other in others:
            block = block - other @ (other.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    return left[:, sizes > 1e-13 * max(1.0, sizes.max(initial=0))]


def _bidiagonalise(rows: DataFrame, mean: Whitening, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Components and singular values of the centred rows, all that vary and at most ``wanted``."""
    width = len(mean.sums)
    random = np.random.default_rng(0)
    directions = [np.linalg.qr(random.normal(size=(width, min(wanted, width))))[0]]  # V
    made_of: list[np.ndarray] = []  # U = X made_of
    images: list[np.ndarray] = []  # XᵀU
    largest = 0.0
    while True:
        # X v without what earlier columns of U hold of it.
        block = directions[-1]
        for _ in range(2):
            for w, image in zip(made_of, images, strict=True):
                block = block - w @ (image.T @ block)

        def back_and_forth(matrix: np.ndarray, block: np.ndarray = block) -> np.ndarray:
            centred = mean.centred(matrix)
            return (centred.T @ (centred @ block)).ravel()

        image = sum_over_vectors(rows, back_and_forth, block.size).reshape(block.shape)
        squares, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        largest = max(largest, np.sqrt(max(squares.max(initial=0), 0)))
        varies = squares > (NO_VARIANCE * largest) ** 2
        upright = turn[:, varies] / np.sqrt(squares[varies])
        made_of.append(block @ upright)
        images.append(image @ upright)

        basis = np.hstack(directions)
        small = np.hstack(images).T @ basis  # UᵀXV, bidiagonal
        left, sizes, right = np.linalg.svd(small, full_matrices=False)
        following = _orthogonal(images[-1], directions) if basis.shape[1] < width and varies.any() else np.zeros((width, 0))
        following = following[:, : width - basis.shape[1]]
        # How far Xᵀu still leads out of the space searched, for the components found so far.
        leads_out = np.linalg.norm((following.T @ images[-1]) @ left[-images[-1].shape[1] :, :wanted]) if varies.any() else 0.0
        if not following.shape[1] or (len(sizes) >= wanted and leads_out <= CONVERGED * largest):
            found = sizes[:wanted] > NO_VARIANCE * largest
            return (basis @ right.T)[:, :wanted][:, found], sizes[:wanted][found]
        directions.append(following)


def learn_whitening(
    rows: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8, dimensions: int | None = None
) -> Whitening | None:
    """The ``components`` directions of most variance of integer vectors (see ``fixed_point``); None without any.

    There are fewer if the vectors vary in fewer directions, and none if all are equal.
    """
    vectors = store(usable_vectors(rows, id_column, vector_column, LARGEST_NUMBER, dimensions).select("vector"), "vectors")
    first = vectors.first()
    if first is None:
        return None
    width = len(first["vector"])
    totals = sum_over_vectors(vectors, lambda matrix: np.append(matrix.sum(axis=0), len(matrix)), width + 1, exact=True)
    mean = Whitening(int(totals[-1]), totals[:-1], np.zeros((width, 0)), np.zeros(0), 0.0)
    squares = sum_over_vectors(vectors, lambda matrix: np.array([(mean.centred(matrix) ** 2).sum()]), 1)[0]
    if not squares:
        return mean
    found, sizes = _bidiagonalise(vectors, mean, components)
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    learned = Whitening(mean.count, mean.sums, found * signs, sizes**2 / mean.count, squares / mean.count)

    def moments(matrix: np.ndarray) -> np.ndarray:
        white = learned.project(matrix)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    n = found.shape[1]
    first_moments, second = np.split(sum_over_vectors(vectors, moments, n + n * n) / mean.count, [n])
    error = np.abs(second.reshape(n, n) - np.outer(first_moments, first_moments) - np.eye(n)).max()
    return Whitening(learned.count, learned.sums, learned.components, learned.variances, learned.total_variance, float(error))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch, matrix in vector_chunks(batches):
        apart = model.numerators(matrix)
        if np.abs(apart).max(initial=0) ** 2 * matrix.shape[1] >= 2**62:
            apart = apart.astype(object)
        deviation = pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))
        white = model.project(matrix)
        offsets = np.arange(len(white) + 1) * white.shape[1]
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(white.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, lists], ["id", "deviation", "whitened"])


def whiten(rows: DataFrame, model: Whitening | None, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows ``(id, deviation, whitened)`` of the usable integer vectors.

    ``whitened`` has one number per component.  ``deviation`` is the squared
    distance from the mean times the squared number of vectors learned from, a
    whole number.  Repeated rows each get a row, and none is returned without a
    model.  Other columns aren't read.
    """
    width = len(model.sums) if model else -1
    vectors = usable_vectors(rows, id_column, vector_column, LARGEST_NUMBER, width)
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(lambda batches: _whiten(batches, model), f"id {kind}, deviation decimal(38,0), whitened array<double>")
