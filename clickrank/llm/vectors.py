"""Vectors as arrays inside tasks, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_NUMBERS = 2**20  # so many numbers are worked on at a time


def usable_vectors(
    rows: DataFrame, id_column: str, vector_column: str, largest: float, dimensions: int | None = None, keep: str | None = None
) -> DataFrame:
    """``(id, vector)``, and ``keep`` as ``kept``, of the rows whose vector is whole.

    Left out are null vectors, those with a null, NaN or infinite component or one
    beyond ``largest`` in size, and those of another length than ``dimensions``: by
    default the most frequent length above 0, the smaller one of two.
    """
    kept = [F.col(f"`{keep}`").alias("kept")] if keep else []
    vectors = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector"), *kept)
    whole = vectors.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= largest)))  # NaN is above any number
    if dimensions is None:
        length = F.size("vector").alias("length")
        first = whole.groupBy(length).count().where("length > 0").orderBy(F.desc("count"), "length").first()
        dimensions = first["length"] if first else -1
    return whole.where(F.size("vector") == dimensions)


def vector_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their column ``vector`` as a matrix."""
    for batch in batches:
        if batch.num_rows:
            size = max(1, CHUNK_NUMBERS // max(1, len(batch.column("vector")[0])))
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def sum_over_vectors(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, exact: bool = False) -> np.ndarray:
    """The sum of ``measure``, a flat array of ``size`` numbers for some vectors, over all of them.

    Every task adds up its own vectors, and Spark the tasks' sums, place by
    place.  So the driver gets one array, however many rows or tasks there are.
    ``exact`` sums are of integers, the others of doubles.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in vector_chunks(batches):
            total = measure(matrix) if total is None else total + measure(matrix)
        if total is not None:
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(total[places])], ["place", "value"])

    kind = "bigint" if exact else "double"
    sums = vectors.select("vector").mapInArrow(fold, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toArrow()
    total = np.zeros(size, np.int64 if exact else np.float64)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    return total
