"""Lines, sentences and passages that recur across documents.

Lines, and the sentences in them, are sorted into a log-template tree.  A
line's place in the tree is fixed by how many tokens it has, then by its
leading tokens, then by one half of the rest.  Tokens with digits count as a
variable field, and so does anything in the other half.  "Copyright 2021 by A
Ltd, all rights reserved" and "Copyright 2019 by B Ltd, all rights reserved"
thus meet in one template.  Where fields outweigh words, as in rows of figures,
only equal lines meet.

A template that enough documents have is dropped from all of them but the
first, so that no text is lost altogether.

Passages of 50 words or more are dropped wherever they stand, word for word,
from the second document on.  Each passage has a seed, the smallest fingerprint
of the short runs in it, which is the same in every document that has the
passage.  Neighbouring passages with one seed form a stretch, and stretches are
compared first.  A document that isn't the first with a stretch loses all of it.
Single passages are compared only where a seed has different stretches, and only
in the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.chunks import CHUNK_BYTES, text_chunks
from clickrank.llm.storage import free_name, store, text_of
from clickrank.llm.word_hashes import find_words, mix, text_bytes

LEADING_TOKENS = 3
PASSAGE_TOKENS = 50
SEED_TOKENS = 16
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FIELD = np.uint64(1)  # stands for any token with a digit
_ENDS_SENTENCE, _CLOSES = np.zeros(256, bool), np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?")] = True
_CLOSES[list(b"\"')]")] = True
_DIGIT, _LETTER = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _KIND[0x80:] = _LETTER


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base and of its inverse."""
    return _whole_powers(CHUNK_BYTES + 1)[:, :n] if n <= CHUNK_BYTES + 1 else _whole_powers.__wrapped__(n)


@lru_cache(1)
def _whole_powers(n: int) -> np.ndarray:
    powers = np.repeat(np.array([[_BASE], [_INVERSE]], np.uint64), n, axis=1)
    powers[:, 0] = 1
    return np.cumprod(powers, axis=1, dtype=np.uint64)


class _Runs:
    """Fingerprints of any runs of ``values``, from one running sum."""

    def __init__(self, values: np.ndarray):
        powers = _powers(len(values) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[0, :-1], dtype=np.uint64)))
        self.shift = powers[1]

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.shift[first])


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags)))


@dataclass
class _Tokens:
    """The tokens of a batch of texts: where they stand in ``data``, and in which line."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # tokens of text i: bounds[i] to bounds[i + 1]
    line_of_byte: np.ndarray  # lines are numbered through the batch
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        data, text_bounds = text_bytes(texts)
        found = find_words(texts)
        ends = found.starts + found.lengths
        newline = data == 10
        line_of_byte = np.cumsum(newline) - newline + np.repeat(np.arange(len(texts)), np.diff(text_bounds))
        return cls(data, text_bounds, found.starts, ends, found.bounds, line_of_byte, _Runs(_OF_BYTE[data])(found.starts, ends))

    def text_of(self, token: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))[token]

    @cached_property
    def runs(self) -> _Runs:
        return _Runs(self.hashes)


def _templates(tokens: _Tokens, least_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first token and end of each line and sentence, once for each template it may belong to."""
    n = len(tokens.starts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    line = tokens.line_of_byte[tokens.starts]
    new_line = np.concatenate(([True], line[1:] != line[:-1]))
    last, before = tokens.data[tokens.ends - 1], tokens.data[np.maximum(tokens.ends - 2, tokens.starts)]
    closed = _ENDS_SENTENCE[last] | (_CLOSES[last] & _ENDS_SENTENCE[before])
    lines = np.flatnonzero(new_line)
    sentences = np.flatnonzero(new_line | np.concatenate(([True], closed[:-1])))
    parts = np.unique(np.concatenate([at * (n + 1) + np.append(at[1:], n) for at in (lines, sentences)]))
    first, end = parts // (n + 1), parts % (n + 1)
    first, end = first[end - first >= least_tokens], end[end - first >= least_tokens]

    kinds = np.bitwise_or.reduceat(_KIND[tokens.data], tokens.starts)  # only white space lies between tokens
    field = (kinds & _DIGIT) > 0
    fields, words = _sums(field), _sums(kinds == _LETTER)
    exact, masked = tokens.runs, _Runs(np.where(field, _FIELD, tokens.hashes))

    size = end - first
    split = first + LEADING_TOKENS + (size - LEADING_TOKENS + 1) // 2
    long = size >= 3 * LEADING_TOKENS
    keys, firsts, ends = [], [], []
    for half, chosen in enumerate((~long, long, long)):
        a, b, c = first[chosen], split[chosen], end[chosen]
        spans = [[(a, c)], [(a, b)], [(a, a + LEADING_TOKENS), (b, c)]][half]
        key = mix((c - a).astype(np.uint64) * np.uint64(4) + np.uint64(half))
        for x, y in spans:
            key = mix(key ^ masked(x, y))
        n_fields, n_words = (sum(total[y] - total[x] for x, y in spans) for total in (fields, words))
        vague = (n_words < LEADING_TOKENS) | (n_words < 2 * n_fields) | (words[c] - words[a] < 2 * (fields[c] - fields[a]))
        keys.append(np.where(vague & (fields[c] > fields[a]), exact(a, c), key))
        firsts.append(a)
        ends.append(c)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(ends)


@dataclass
class _Passages:
    """Each run of ``PASSAGE_TOKENS`` tokens inside one text, and the stretches of neighbours with one seed."""

    runs: _Runs
    first: np.ndarray
    begin: np.ndarray  # of each stretch, as are those below
    end: np.ndarray
    seeds: np.ndarray
    n_passages: np.ndarray

    @classmethod
    def of(cls, tokens: _Tokens) -> _Passages:
        n, runs, none = len(tokens.starts), tokens.runs, np.zeros(0, np.int64)
        if n < PASSAGE_TOKENS:
            return cls(runs, none, none, none, none.astype(np.uint64), none)
        at = np.arange(n - SEED_TOKENS + 1)
        seeds, width, wanted = runs(at, at + SEED_TOKENS), 1, PASSAGE_TOKENS - SEED_TOKENS + 1
        while width < wanted:  # the smallest of ever more neighbours
            step = min(width, wanted - width)
            seeds = np.minimum(seeds[:-step], seeds[step:])
            width += step
        first = np.arange(n - PASSAGE_TOKENS + 1)
        first = first[first + PASSAGE_TOKENS <= np.repeat(tokens.bounds[1:], np.diff(tokens.bounds))[first]]
        seeds = seeds[first]
        new = np.ones(len(first), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (np.diff(first) > 1)
        at = np.flatnonzero(new)
        n_passages = np.diff(np.append(at, len(first)))
        return cls(runs, first, first[at], first[at] + n_passages - 1 + PASSAGE_TOKENS, seeds[at], n_passages)

    def stretch_keys(self) -> np.ndarray:
        return self.runs(self.begin, self.end)

    def keys(self, first: np.ndarray) -> np.ndarray:
        return self.runs(first, first + PASSAGE_TOKENS)


def _keys_per_text(batch: pa.RecordBatch, text: np.ndarray, keys: np.ndarray, seeds: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows (id, text_hash, key, seed), each key once per text."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
    at = pa.array(text[new])
    seed = pa.nulls(len(at), pa.int64()) if seeds is None else pa.array(seeds[order][new].view(np.int64))
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(at), batch.column("text_hash").take(at), pa.array(keys[new].view(np.int64)), seed], ["id", "text_hash", "key", "seed"]
    )


def _find_parts(batches: Iterator[pa.RecordBatch], least_tokens: int) -> Iterator[pa.RecordBatch]:
    """The templates, which have no seed, and the stretches of each text."""
    for batch in text_chunks(batches):
        tokens = _Tokens.of(batch.column("text"))
        keys, first, _ = _templates(tokens, least_tokens)
        yield _keys_per_text(batch, tokens.text_of(first), keys)
        passages = _Passages.of(tokens)
        yield _keys_per_text(batch, tokens.text_of(passages.begin), passages.stretch_keys(), passages.seeds)


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows that also have ``stretches``: the passages in these."""
    for batch in text_chunks(batches):
        tokens = _Tokens.of(batch.column("text"))
        passages = _Passages.of(tokens)
        wanted = _is_wanted(tokens.text_of(passages.begin), passages.stretch_keys(), batch.column("stretches"))
        first = passages.first[np.repeat(wanted, passages.n_passages)]
        yield _keys_per_text(batch, tokens.text_of(first), passages.keys(first))


def _is_wanted(text: np.ndarray, keys: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Whether each key is in its text's list in ``wanted``."""
    owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    listed, ours = _in_text(owner, wanted.flatten().to_numpy().view(np.uint64)), _in_text(text, keys)
    # Most keys aren't listed, and their leading bits tell.
    leading = np.zeros(1 << 18, bool)
    leading[listed >> np.uint64(46)] = True
    hit = leading[ours >> np.uint64(46)]
    hit[hit] = np.isin(ours[hit], listed)
    return hit


def _in_text(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(np.arange(1, text.max(initial=0) + 2, dtype=np.uint64))[text] ^ keys


def _cut(texts: pa.Array, dropped_keys: pa.Array, least_tokens: int) -> pa.Array:
    """Each text without the parts that have one of its keys, and how many lines went with them."""
    tokens = _Tokens.of(texts)
    edges = np.zeros(len(tokens.starts) + 1, np.int64)
    passages = _Passages.of(tokens)
    for keys, first, end in (
        _templates(tokens, least_tokens),
        (passages.stretch_keys(), passages.begin, passages.end),
        (passages.keys(passages.first), passages.first, passages.first + PASSAGE_TOKENS),
    ):
        hit = _is_wanted(tokens.text_of(first), keys, dropped_keys)
        edges += np.bincount(first[hit], minlength=len(edges)) - np.bincount(end[hit], minlength=len(edges))
    dropped = np.cumsum(edges[:-1]) > 0

    data, line_of_byte = tokens.data, tokens.line_of_byte
    line = line_of_byte[tokens.starts]
    line_bounds = _sums(np.bincount(np.repeat(np.arange(len(texts)), np.diff(tokens.text_bounds))[data == 10], minlength=len(texts)) + 1)
    n_tokens = np.bincount(line, minlength=line_bounds[-1])
    gone = (n_tokens > 0) & (np.bincount(line[dropped], minlength=line_bounds[-1]) == n_tokens)
    keep = ~gone[line_of_byte]
    if dropped.any():
        # What follows a token up to the next one goes with it, except for the line's end and the next line's indentation.
        at = np.flatnonzero(dropped)
        breaks = np.append(np.flatnonzero(data == 10), len(data))
        stop = np.minimum(np.append(tokens.starts, len(data))[at + 1], breaks[np.searchsorted(breaks, tokens.ends[at])])
        stop = np.minimum(stop, tokens.text_bounds[tokens.text_of(at) + 1])
        change = np.zeros(len(data) + 1, np.int8)
        change[tokens.starts[at]] += 1
        change[stop] -= 1
        keep &= np.cumsum(change[:-1], dtype=np.int8) == 0
    # A text whose last line is gone ends without the line break before it.
    kept = np.flatnonzero(keep)
    final = np.searchsorted(kept, tokens.text_bounds[1:]) - 1
    cut_end = gone[line_bounds[1:] - 1] & (final >= np.searchsorted(kept, tokens.text_bounds[:-1]))
    keep[kept[final[cut_end]]] = False
    offsets = _sums(keep)[tokens.text_bounds].astype(np.int64)
    left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[keep].tobytes())).cast(pa.string())
    n_gone = np.diff(_sums(gone)[line_bounds])
    return pa.StructArray.from_arrays([left, pa.array(n_gone.astype(np.int64))], ["text", "n_dropped"])


def _recurring_keys(keys: DataFrame, least_documents: int, name: str) -> DataFrame:
    """The rows of ``keys`` to drop: those of enough documents, without the first of these."""
    often = store(keys.groupBy("key").count().where(F.col("count") >= least_documents).select("key"), f"frequent-{name}")
    rows = store(keys.join(often, "key"), f"rows-of-frequent-{name}")
    recurring = (
        rows.groupBy("key", "id")
        .agg(F.lit(1).alias("one"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("first_id"))
        .where(F.col("documents") >= least_documents)
    )
    return rows.join(store(recurring, f"recurring-{name}"), "key").where(~F.col("id").eqNullSafe(F.col("first_id"))).select("id", "text_hash", "key")


def _same_text(docs: DataFrame, keys: DataFrame):
    return docs["id"].eqNullSafe(keys["key_id"]) & (docs["text_hash"] == keys["key_hash"])


def _keys_of_texts(keys: DataFrame, name: str) -> DataFrame:
    """One row (key_id, key_hash, ``name``) per text, with the list of its keys."""
    lists = keys.groupBy("id", "text_hash").agg(F.collect_set("key").alias(name))
    return lists.withColumnsRenamed({"id": "key_id", "text_hash": "key_hash"})


def _recurring_passages(texts: DataFrame, stretches: DataFrame, kind: str) -> DataFrame:
    """Rows (id, text_hash, key) of the stretches and single passages to drop."""
    often = store(stretches.groupBy("seed").count().where("count > 1").select("seed"), "frequent-seeds")
    rows = store(stretches.join(often, "seed"), "stretches-of-frequent-seeds")
    owners = store(rows.groupBy("seed", "key").agg(F.min("id").alias("first_id")), "first-with-stretch")
    owned = rows.join(owners, ["seed", "key"]).withColumn("is_first", F.col("id").eqNullSafe(F.col("first_id")))
    owned = store(owned.select("id", "text_hash", "key", "seed", "is_first"), "owned-stretches")

    varied = owners.groupBy("seed").count().where("count > 1").select("seed")
    wanted = _keys_of_texts(owned.where("is_first").join(varied, "seed"), "stretches")
    some = texts.join(wanted, _same_text(texts, wanted)).select("id", "text_hash", "text", "stretches")
    passages = store(some.mapInArrow(_find_passages, kind).drop("seed"), "passages")
    recurring = (
        passages.groupBy("key")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count_if(F.col("id").isNull()).alias("without_id"))
        .where("first_id < last_id OR first_id IS NOT NULL AND without_id > 0")
        .select("key", "first_id")
    )
    single = passages.join(store(recurring, "recurring-passages"), "key").where("NOT id <=> first_id")
    return owned.where("NOT is_first").select("id", "text_hash", "key").unionByName(single.select("id", "text_hash", "key"))


def drop_recurring_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_documents: int = 10,
    least_tokens: int = 3,
) -> tuple[DataFrame, str, str]:
    """``docs`` without recurring lines, sentences and long passages, and the names of two added columns: lines before, and lines dropped.

    Lines and sentences of fewer than ``least_tokens`` tokens are never dropped
    by themselves.  Passages of ``PASSAGE_TOKENS`` tokens recur from two
    documents on, templates from ``least_documents`` on.  Of a line that recurs in part, the rest stays, and the line
    doesn't count as dropped.  A template stays in the document with the
    smallest id; rows without an id count as one document that comes last.  A
    line that repeats inside one document counts once.  Null texts stay null.
    Rows and other columns stay as they are.
    """
    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    text = text_of(docs, text_column)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, text_hash bigint, key bigint, seed bigint"
    parts = store(texts.mapInArrow(lambda batches: _find_parts(batches, least_tokens), kind), "text-parts")
    templates = parts.where("seed IS NULL").drop("seed")
    dropped = _recurring_keys(templates, least_documents, "templates").unionByName(
        _recurring_passages(texts, parts.where("seed IS NOT NULL"), kind)
    )
    drop_id, drop_hash, drop_keys, left = (free_name(docs, name) for name in ("_drop_id", "_drop_hash", "_drop_keys", "_left"))
    dropped = _keys_of_texts(dropped, drop_keys).withColumnsRenamed({"key_id": drop_id, "key_hash": drop_hash})

    @F.arrow_udf("struct<text: string, n_dropped: bigint>")
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, keys], ["text", "keys"])
        parts = [_cut(part.column("text"), part.column("keys"), least_tokens) for part in text_chunks(iter([rows]))]
        return pa.concat_arrays(parts) if parts else _cut(texts, keys, least_tokens)

    same = docs[f"`{id_column}`"].eqNullSafe(dropped[drop_id]) & (F.xxhash64(text) == dropped[drop_hash])
    recurs = F.col(drop_keys).isNotNull()
    return (
        docs.join(dropped, same, "left")
        .withColumn(left, cut(F.when(recurs, text).otherwise(""), F.coalesce(drop_keys, F.array().cast("array<bigint>"))))
        .withColumns({n_lines: F.size(F.split(text, "\n")).cast("bigint"), n_dropped: F.col(f"{left}.n_dropped")})
        .withColumn(text_column, F.when(recurs, F.col(f"{left}.text")).otherwise(F.col(f"`{text_column}`")))
        .drop(drop_id, drop_hash, drop_keys, left),
        n_lines,
        n_dropped,
    )
