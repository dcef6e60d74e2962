"""How predictable texts are, by prediction by partial matching (PPM) over bytes.

Each byte is predicted from the five before it.  Where they were never followed
by this byte in training, the model escapes to the last four, and so on.  An
escape is as probable as half the share of different bytes among those seen
there (method D), and bytes that the longer context knows are excluded from the
shorter one.  A text's score is the log10 probability of all its bytes and its end.

The trie of contexts is never in one place.  A byte's probability depends only
on the six bytes that end with it, so:

1. Documents are dealt into blocks of some 50 MB.  Each block lists its
   different six-byte sequences, with how often its training texts have them.
2. Counts are added up over all blocks.  Branches of the trie that share the
   two latest context bytes are worked out together.
3. Every block gets the probabilities of just its own sequences, and scores its texts.

Only the counts of byte pairs, 65,536 at most, pass through the driver.  A
smoothed word model is counted and scored the same way, for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.storage import store, text_of
from clickrank.llm.word_hashes import hash_words, text_bytes

ORDER = 5
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
WORD = np.uint64(1 << 63)  # set in the keys of words, never in those of byte sequences
BLOCK_BYTES = 48 * 2**20
CHUNK_TEXTS = 500
TOTAL = -1


def byte_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's bytes and end as six-byte sequences, and where each text begins.

    The latest context byte comes first and the predicted byte last, so that
    contexts with the same recent bytes are neighbours when sorted.
    """
    data, bounds = text_bytes(texts)
    lengths = np.diff(bounds)
    padded = np.full(len(data) + len(lengths) * (ORDER + 1), START, np.uint8)
    shift = np.arange(len(lengths)) * (ORDER + 1) + ORDER
    padded[np.arange(len(data)) + np.repeat(shift, lengths)] = data
    padded[bounds[1:] + shift] = END
    codes = np.zeros(max(len(padded) - ORDER, 0), np.uint64)
    for back in range(1, ORDER + 1):
        codes = (codes << np.uint64(8)) | padded[ORDER - back : len(padded) - back]
    codes = (codes << np.uint64(8)) | padded[ORDER:]
    return codes[padded[ORDER:] != START], bounds + np.arange(len(bounds))


def words_and_end(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's hashed words and one end, and where each text begins."""
    words = hash_words(texts)
    return np.insert(words.hashes | WORD, words.bounds[1:], WORD), words.bounds + np.arange(len(words.bounds))


class Lookup:
    """Values of known keys for millions of queries at once: hash tables, each for the keys that collided before."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.levels = keys, values, []
        left = np.arange(len(keys))
        while len(left):
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * len(self.levels) + 1)) % 2**64)
            shift = np.uint64(64 - (len(left).bit_length() + 2))
            slots = (keys[left] * factor) >> shift
            table = np.zeros(1 << int(64 - shift), np.int64)
            table[slots] = left
            self.levels.append((factor, shift, table))
            left = left[table[slots] != left]

    def __getitem__(self, queries: np.ndarray) -> np.ndarray:
        found = np.zeros(len(queries), np.int64)
        open_ = slice(None)
        for factor, shift, table in self.levels:
            asked = queries[open_]
            at = table[(asked * factor) >> shift]
            found[open_] = at
            missed = np.flatnonzero(self.keys[at] != asked)
            open_ = missed if isinstance(open_, slice) else open_[missed]
            if not len(open_):
                break
        return self.values[found]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _mentions(block: pa.Table) -> pa.Table:
    """A block's different sequences and words, with their number in training texts."""
    parts = []
    for learn in (True, False):
        texts = block.filter(pc.equal(block.column("learn"), learn)).column("text").combine_chunks()
        for at in range(0, len(texts), CHUNK_TEXTS):
            chunk = texts.slice(at, CHUNK_TEXTS)
            for items in (byte_contexts(chunk)[0], words_and_end(chunk)[0]):
                keys, counts = np.unique(items, return_counts=True)
                parts.append((keys, counts * learn))
            if len(parts) >= 32:
                parts = [_merged(parts)]
    keys, counts = _merged(parts)
    number = np.full(len(keys), block.column("block")[0].as_py(), np.int32)
    return pa.table({"block": number, "key": keys.view(np.int64), "n": counts.astype(np.int64)})


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each (byte before, byte) in the training texts, and of all bytes."""
    pairs, total = np.zeros(65536, np.int64), 0
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_TEXTS):
            part = batch.slice(at, CHUNK_TEXTS)
            total += int(text_bytes(part.column("text"))[1][-1]) + part.num_rows
            codes, _ = byte_contexts(part.column("text").filter(part.column("learn")))
            latest = (codes >> np.uint64(8 * ORDER)) << np.uint64(8) | (codes & np.uint64(255))
            pairs += np.bincount(latest.astype(np.int64), minlength=65536)
    seen = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.array([TOTAL, *seen.tolist()], pa.int32()), pa.array([total, *pairs[seen].tolist()], pa.int64())], ["pair", "n"])


def sequence_scores(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence's last byte after those before it.

    ``codes`` are different sequences whose two latest context bytes are the
    same, and all that training has of these.  ``pairs[before, byte]`` counts
    byte pairs of all training texts.
    """
    symbol = (codes & np.uint64(255)).astype(np.int64)
    before = int(codes[0] >> np.uint64(8 * ORDER))
    escaped, score, open_ = np.zeros(len(codes)), np.zeros(len(codes)), np.ones(len(codes), bool)
    excluded, known = np.zeros(len(codes)), np.zeros(len(codes))
    contexts = {}
    for order in range(ORDER, 1, -1):
        context = codes >> np.uint64(8 * (ORDER - order + 1))
        context_no = np.unique(context, return_inverse=True)[1]
        _, first, pair_no = np.unique(context_no * 256 + symbol, return_index=True, return_inverse=True)
        contexts[order] = context_no, first, np.bincount(pair_no, counts)[pair_no]
    after_one, overall = pairs[before], pairs.sum(axis=0)
    seen = {order: n for order, (_, _, n) in contexts.items()} | {1: after_one[symbol], 0: overall[symbol]}
    for order in range(ORDER, -1, -1):
        n = seen[order]
        if order > 1:
            context_no, first, _ = contexts[order]
            total = np.bincount(context_no[first], n[first])[context_no]
            different = np.bincount(context_no[first], n[first] > 0)[context_no]
            shorter = np.bincount(context_no[first], seen[order - 1][first] * (n[first] > 0))[context_no]
        else:
            row = after_one if order else overall
            total, different = float(row.sum()), float((row > 0).sum())
            shorter = float(overall[row > 0].sum())
        fresh = different - known
        mass = total - excluded
        usable = open_ & (mass > 0)
        hit = usable & (n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(hit, escaped + np.log10((n - 0.5) / mass), score)
            escaped = np.where(usable & ~hit, escaped + np.log10(fresh / 2 / mass), escaped)
        open_ &= ~hit
        excluded, known = shorter * np.ones(len(codes)), different * np.ones(len(codes))
    return np.where(open_, escaped - np.log10(np.maximum(256 - known, 1)), score)


def _score_branch(branch: pa.Table, pairs: np.ndarray) -> pa.Table:
    codes = branch.column("key").to_numpy().view(np.uint64)
    scores = sequence_scores(codes, branch.column("n").to_numpy(), pairs)
    return pa.table({"key": branch.column("key"), "value": pa.array(scores)})


def _score_block(block: pa.Table, values: pa.Table) -> pa.Table:
    """Scores of a block's texts from the values of its sequences (log10) and words (training counts)."""
    keys, value = values.column("key").to_numpy().view(np.uint64), values.column("value").to_numpy()
    is_word = keys >= WORD
    sequences, words = Lookup(keys[~is_word], value[~is_word]), Lookup(keys[is_word], value[is_word])
    texts, columns = block.column("text").combine_chunks(), [[], [], [], []]
    for at in range(0, len(texts), CHUNK_TEXTS):
        chunk = texts.slice(at, CHUNK_TEXTS)
        codes, bounds = byte_contexts(chunk)
        tokens, token_bounds = words_and_end(chunk)
        counts = words[tokens]
        columns[0].append(np.diff(token_bounds))
        columns[1].append(np.add.reduceat(counts > 0, token_bounds[:-1], dtype=np.int64))
        columns[2].append(np.add.reduceat(np.log10(counts + 0.1), token_bounds[:-1]))
        columns[3].append(np.add.reduceat(sequences[codes], bounds[:-1]))
    n_tokens, n_known, word_logs, score = (np.concatenate(x) if x else np.zeros(0) for x in columns)
    return pa.table(
        {
            "id": block.column("id"),
            "learn": block.column("learn"),
            "n_tokens": pa.array(n_tokens.astype(np.int64)),
            "n_known": pa.array(n_known.astype(np.int64)),
            "word_logs": pa.array(word_logs.astype(np.float64)),
            "score": pa.array(score.astype(np.float64)),
        }
    )


def score_texts(docs: DataFrame, learn: Column, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, learning from those where ``learn`` is true.

    Columns: ``id``, ``learned_from``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` of
    the smoothed word model and ``score`` of the byte model.  Null text counts
    as empty; a null ``learn`` as false.
    """
    text = text_of(docs, text_column)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    pairs = np.zeros((256, 256))
    total = 0
    counted = rows.select("text", "learn").mapInArrow(_pair_counts, "pair int, n bigint").groupBy("pair").agg(F.sum("n"))
    for pair, n in counted.collect():
        if pair == TOTAL:
            total = n
        else:
            pairs[pair >> 8, pair & 255] = n
    blocks = total // BLOCK_BYTES + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    mentions = store(dealt.groupBy("block").applyInArrow(_mentions, "block int, key bigint, n bigint"), "mentions")

    sequences = mentions.where("key >= 0")
    branch = F.shiftrightunsigned("key", 8 * (ORDER - 1))
    scored = (
        sequences.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .groupBy(branch.alias("branch"))
        .applyInArrow(lambda table: _score_branch(table, pairs), "key bigint, value double")
    )
    # A word has one row per block at most, however frequent it is.
    words = mentions.where("key < 0").selectExpr("block", "key", "cast(sum(n) OVER (PARTITION BY key) AS double) AS value")
    values = sequences.join(scored, "key").select("block", "key", "value").unionByName(words)
    kind = rows.schema["id"].dataType
    result = (
        dealt.groupBy("block")
        .cogroup(values.groupBy("block"))
        .applyInArrow(
            _score_block,
            f"id {kind.simpleString()}, learn boolean, n_tokens bigint, n_known bigint, word_logs double, score double",
        )
    )
    in_training = mentions.where("key < 0").groupBy("key").agg(F.sum("n").alias("n")).where("n > 0")
    tokens, different = in_training.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return result.select(
        "id",
        F.col("learn").alias("learned_from"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (different + 1)))).alias("base_score"),
        "score",
    )
