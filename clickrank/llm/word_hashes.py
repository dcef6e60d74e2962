"""Words and word shingles of many texts at once, as 64-bit fingerprints.

Texts arrive as one Arrow column.  Their bytes lie in one buffer, so words are
found and hashed with a few array operations over the whole batch instead of a
Python step per word.  A word is a run of bytes other than ASCII white space,
after lower-casing A-Z.  Words and shingles are told apart by 64-bit
fingerprints: among a billion distinct ones, about one pair in forty such
corpora is expected to collide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

MAX_VECTOR_LENGTH = 40  # longer words are hashed one by one
_SEED = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and where each text starts (with the end last).

    Null counts as an empty text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class FoundWords:
    """Where the words of a batch stand in ``data``, its lower-cased bytes; ``bounds`` as in `Words`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(texts: pa.Array) -> FoundWords:
    raw, bounds = text_bytes(texts)
    data = _LOWER[raw]
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([True], space))[:-1] | edge[:-1]
    after = np.concatenate((space, [True]))[1:] | edge[1:]
    starts = np.flatnonzero(~space & before)
    return FoundWords(data, starts, np.flatnonzero(~space & after) + 1 - starts, np.searchsorted(starts, bounds))


@dataclass
class Words:
    """Hashed words of a batch: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def hash_words(texts: pa.Array) -> Words:
    found = find_words(texts)
    data, starts, lengths = found.data, found.starts, found.lengths
    hashes = np.full(len(starts), _SEED)
    # Words sorted by falling length: those with a byte at each position are a leading slice.
    order = np.argsort(-np.minimum(lengths, MAX_VECTOR_LENGTH + 1), kind="stable")
    sorted_starts, sorted_lengths = starts[order], lengths[order]
    state = hashes[order]
    long_words = int(np.searchsorted(-sorted_lengths, -MAX_VECTOR_LENGTH, side="left")) if len(order) else 0
    for i in range(min(MAX_VECTOR_LENGTH, int(lengths.max(initial=0)))):
        n = int(np.searchsorted(-np.minimum(sorted_lengths, MAX_VECTOR_LENGTH + 1), -i, side="left"))
        if n <= long_words:
            break
        part = slice(long_words, n)
        state[part] = (state[part] ^ data[sorted_starts[part] + i]) * _STEP
        state[part] ^= state[part] >> np.uint64(29)
    for i in range(long_words):
        at = sorted_starts[i]
        state[i] = xxhash.xxh3_64_intdigest(data[at : at + sorted_lengths[i]].tobytes())
    hashes[order] = mix(state)
    return Words(hashes, found.bounds)


def hash_shingles(words: Words, size: int) -> Words:
    """Fingerprints of each text's runs of ``size`` words, repeats included.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    n = words.counts
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _SEED) | np.uint64(1)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    total = np.zeros(len(words.hashes), np.uint64)
    for i in range(size):
        total += padded[i : i + len(total)] * weights[i]
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(total)) - words.bounds[owner]
    full = place + size <= n[owner]
    for text in np.flatnonzero((n > 0) & (n < size)):
        first, last = words.bounds[text], words.bounds[text + 1]
        total[first] = (words.hashes[first:last] * weights[: last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
        full[first] = True
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    return Words(mix(total[full]), np.concatenate(([0], np.cumsum(counts))))
