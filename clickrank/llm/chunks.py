"""Work through Arrow batches in pieces of bounded size, and free what they took."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
ROW_BYTES = 100  # what a row costs besides its texts


def free_memory() -> None:
    """Return unused memory to the system.

    Python workers outlive their task.  Without this, each keeps what its
    largest batch needed while others, and Spark itself, are short of it.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # only there with glibc
        ctypes.CDLL(None).malloc_trim(0)


def whole_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches themselves; memory is freed behind the last."""
    try:
        yield from batches
    finally:
        free_memory()


def text_chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``chunk_bytes`` of text each; a longer text makes up a slice by itself."""
    for batch in whole_batches(batches):
        sizes = np.full(batch.num_rows, ROW_BYTES, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + chunk_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
