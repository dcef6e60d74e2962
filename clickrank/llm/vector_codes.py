"""Compress vectors to one byte per part, with codebooks learned from all of them.

Vectors are cut into consecutive parts.  Each part position has a codebook, and
a vector's code names the nearest entry for every part.  Numbers are integers,
so distances, ties and codebooks come out the same however Spark deals the rows.

The nearest entry is searched in a geometric near-neighbour access tree (GNAT)
over the codebook.  A node has a few entries as split points, and every other
entry belongs to the nearest of them.  For each pair of split points the node
stores between which distances from the first the entries of the second lie.
If a query's distance to the first leaves no room for anything as near as the
best entry so far, the second's whole subtree is passed over.  Bounds are
rounded so that this holds strictly; entries that remain, ties among them, are
compared by their exact integer distance.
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

SPLIT_POINTS = 8
# Squared distances of vectors with up to 2,048 such components fit 64 bits.
LARGEST_COMPONENT = 2**17 - 1
ROUNDING = 2.0**-50
MANY_LABELS = 100_000


def _distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Node:
    """Split points, by their place in the codebook, and what is known about the entries that belong to each."""

    splits: np.ndarray
    nearest: np.ndarray  # nearest[i, j]: at least so far from split point i are those of j, itself included
    farthest: np.ndarray
    children: list[Node | None]


def build_tree(entries: np.ndarray, places: np.ndarray | None = None) -> Node | None:
    """A tree over ``entries[places]``, by default over all entries."""
    places = np.arange(len(entries)) if places is None else places
    if not len(places):
        return None
    # Split points far from each other: each next one is the farthest from those before.
    splits, room = [0], _distances(entries[places], entries[places[0]])
    while len(splits) < min(SPLIT_POINTS, len(places)) and room.max() > 0:
        splits.append(int(room.argmax()))
        room = np.minimum(room, _distances(entries[places], entries[places[splits[-1]]]))
    from_splits = np.stack([_distances(entries[places], entries[places[i]]) for i in splits])
    owner = from_splits.argmin(axis=0)
    owner[splits] = np.arange(len(splits))
    members = [np.flatnonzero(owner == j) for j in range(len(splits))]
    away = np.sqrt(from_splits)
    return Node(
        places[splits],
        np.stack([away[:, m].min(axis=1) for m in members], axis=1) * (1 - ROUNDING),
        np.stack([away[:, m].max(axis=1) for m in members], axis=1) * (1 + ROUNDING),
        [build_tree(entries, places[m[m != splits[j]]]) for j, m in enumerate(members)],
    )


def find_nearest(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of, and squared distance to, the entry nearest to each point; of equally near ones, the first."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    place = np.full(len(points), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(node.splits)), bool)
        for i, split in enumerate(node.splits):
            asked = np.flatnonzero(open_[:, i])
            at = rows[asked]
            distance = _distances(points[at], entries[split])
            better = (distance < best[at]) | ((distance == best[at]) & (split < place[at]))
            best[at[better]], place[at[better]] = distance[better], split
            away, reach = np.sqrt(distance), np.sqrt(best[at]) * (1 + ROUNDING)
            too_near = (away * (1 - ROUNDING) - reach)[:, None] > node.farthest[i]
            too_far = (away * (1 + ROUNDING) + reach)[:, None] * (1 + ROUNDING) < node.nearest[i]
            open_[asked] &= ~(too_near | too_far)
        for j, child in enumerate(node.children):
            if child and open_[:, j].any():
                visit(child, rows[open_[:, j]])

    visit(tree, np.arange(len(points)))
    return place, best


@dataclass(frozen=True)
class Codebooks:
    """For every part position: where the part ends in a vector, and its entries."""

    scale: int
    ends: tuple[int, ...]
    entries: tuple[np.ndarray, ...]

    def parts(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Integer parts of some vectors."""
        scaled = np.floor(matrix.astype(np.float64) * self.scale).astype(np.int64)
        return np.split(scaled, self.ends[:-1], axis=1)

    def assign(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For every part position: the parts, and place of and squared distance to their nearest entries."""
        for part, entries in zip(self.parts(matrix), self.entries, strict=True):
            yield part, *find_nearest(build_tree(entries), entries, part)


def _gather(books: Codebooks, matrix: np.ndarray) -> np.ndarray:
    """For every entry, how many parts are assigned to it and their sum, all in one row of numbers."""
    sums = []
    for (part, place, _), entries in zip(books.assign(matrix), books.entries, strict=True):
        columns = np.column_stack([np.ones(len(part), np.int64), part])
        total = np.zeros((len(entries), columns.shape[1]), np.int64)
        np.add.at(total, place, columns)
        sums.append(total.ravel())
    return np.concatenate(sums)


def _moved(books: Codebooks, totals: np.ndarray) -> Codebooks:
    """Entries moved to the mean of their parts, rounded down; unused ones stay."""
    moved, at = [], 0
    for entries in books.entries:
        size = len(entries) * (entries.shape[1] + 1)
        count, sums = np.split(totals[at : at + size].reshape(len(entries), -1), [1], axis=1)
        moved.append(np.where(count > 0, sums // np.maximum(count, 1), entries))
        at += size
    return Codebooks(books.scale, books.ends, tuple(moved))


def _largest(scale: int) -> float:
    return LARGEST_COMPONENT * 256 / scale


def learn_codebooks(
    rows: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    dimensions: int | None = None,
) -> Codebooks | None:
    """Codebooks of up to 256 entries for ``scale`` times the vectors, rounded down; None without any usable vector.

    They start as the parts of the ``entries`` vectors with the smallest ids (of
    equal ids: the smaller vectors; null ids last).  Every round assigns all
    parts and moves each entry to its parts' mean.  If a length can't be divided
    evenly, parts differ by one component at most.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vectors = usable_vectors(rows, id_column, vector_column, _largest(scale), dimensions)
    first = [row["vector"] for row in vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    if not first:
        return None
    ends = tuple(len(first[0]) * (i + 1) // parts for i in range(parts))
    books = Codebooks(scale, ends, ())
    books = Codebooks(scale, ends, tuple(books.parts(np.array(first))))
    size = sum(part.size + len(part) for part in books.entries)
    for _ in range(rounds):
        books = _moved(books, sum_over_vectors(vectors, lambda matrix, books=books: _gather(books, matrix), size, exact=True))
    return books


def _encode(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch, matrix in vector_chunks(batches):
        found = list(books.assign(matrix))
        code = np.stack([place for _, place, _ in found], axis=1).astype(np.uint8)
        error = np.sum([distance for *_, distance in found], axis=0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("kept"), pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)],
            ["id", "label", "code", "error"],
        )


def encode_vectors(
    rows: DataFrame,
    books: Codebooks | None,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Rows ``(id, label, code, error, label_error)`` of the usable vectors.

    ``code`` has one byte per part.  ``error`` is the squared distance between
    the scaled vector and what its code stands for; ``label_error`` its sum over
    equal labels, null ones together.  Repeated rows each get a row, and none is
    returned without codebooks.  Other columns aren't read.
    """
    largest, dimensions = (_largest(books.scale), books.ends[-1]) if books else (0.0, -1)
    vectors = usable_vectors(rows, id_column, vector_column, largest, dimensions, keep=label_column)
    id_kind, label_kind = (vectors.schema[name].dataType.simpleString() for name in ("id", "kept"))
    coded = store(
        vectors.mapInArrow(lambda batches: _encode(batches, books), f"id {id_kind}, label {label_kind}, code binary, error bigint"),
        "vector-codes",
    )
    totals = store(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").alias("totals")
    if totals.count() <= MANY_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, coded["label"].eqNullSafe(F.col("totals.label")), "left").select(
        "id", coded["label"], "code", "error", "label_error"
    )
