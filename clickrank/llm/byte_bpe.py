"""Byte-level BPE encoding and decoding of whole texts.

A split pattern cuts a text into pre-tokens, and each is encoded by itself.
Most texts are encoded where they lie.  A long text is cut into overlapping
chunks, which are pre-tokenised in parallel.  Where two neighbours both see a
pre-token begin inside their overlap, they agree from there on, so the text is
cut there, and the pieces are encoded in parallel.  If they never agree, as in
one endless word, the rest of the text stays one piece.  The ids are the same
as those of the whole text in either case.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.chunks import text_chunks, whole_batches
from clickrank.llm.storage import text_of

BATCH_TEXTS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Lines of ``base64-token rank``, and the pattern that cuts texts into pre-tokens."""

    lines: bytes
    pattern: str

    @classmethod
    def read(cls, path: str, pattern: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines()) if token}


@lru_cache(maxsize=2)
def encoder_of(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("vocabulary", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks(), special_tokens={})


@lru_cache(maxsize=2)
def _encoder_of_pieces(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Encodes whatever it is given as one pre-token."""
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.ranks(), special_tokens={})


def encode_text(vocabulary: Vocabulary, text: str) -> np.ndarray:
    try:
        return encoder_of(vocabulary).encode_to_numpy(text)
    except ValueError:  # its splitter gives up on about a million white-space characters in a row
        pieces = _encoder_of_pieces(vocabulary)
        return np.concatenate([pieces.encode_to_numpy(match[0]) for match in regex.finditer(vocabulary.pattern, text)])


@lru_cache(maxsize=2)
def tokens_by_id(vocabulary: Vocabulary) -> dict[int, bytes]:
    return {rank: token for token, rank in vocabulary.ranks().items()}


def _lists(values: list, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in values]))).astype(np.int32)
    flat = np.concatenate(values).astype(np.int32) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, kind))


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, ``text``, by its token ids."""
    for part in text_chunks(batches):
        ids = [encode_text(vocabulary, text) for text in part.columns[-1].to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], _lists(ids, pa.int32())], [*part.schema.names[:-1], "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Adds the tokens' bytes, joined, as ``decoded``."""
    token = tokens_by_id(vocabulary).__getitem__
    for batch in whole_batches(batches):
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(at, BATCH_TEXTS)
            lists = part.column("token_ids")
            flat, bounds = lists.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0))))
            decoded = [b"".join(map(token, flat[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])


def _boundaries(batches: Iterator[pa.RecordBatch], pattern: str, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Adds where pre-tokens begin in the first and in the last ``overlap`` characters of each chunk."""
    split = regex.compile(pattern)
    for batch in batches:
        heads, tails = [], []
        for number, text in zip(batch.column("chunk_no").to_pylist(), batch.column("chunk").to_pylist(), strict=True):
            # A pre-token that reaches the end of the chunk may go on behind it: its beginning is certain, its end isn't.
            begins = np.array([match.start() for match in split.finditer(text)], np.int64)
            heads.append(begins[begins < overlap] + number * chunk)
            tails.append(begins[begins >= chunk] + number * chunk)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, _lists(heads, pa.int32()), _lists(tails, pa.int32())], [*batch.schema.names, "head", "tail"]
        )


def _cut_long_texts(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Rows ``(id, text_hash, copies, piece_no, text)``: pieces that can be encoded by themselves."""
    whole = texts.groupBy("id", "text").agg(F.count(F.lit(1)).alias("copies"))
    chunks = whole.select(
        "id", F.xxhash64("text").alias("text_hash"), "copies", "text",
        F.explode(F.sequence(F.lit(0), F.expr(f"cast((char_length(text) - 1) div {chunk} as int)"))).alias("chunk_no"),
    ).select(
        "id", "text_hash", "copies", "chunk_no",
        F.substring("text", F.col("chunk_no") * chunk + 1, F.lit(chunk + overlap)).alias("chunk"),
    )
    kinds = f"{chunks.schema['id'].dataType.simpleString()}"
    seen = chunks.repartition("id", "text_hash", "chunk_no").mapInArrow(
        lambda batches: _boundaries(batches, pattern, chunk, overlap),
        f"id {kinds}, text_hash bigint, copies bigint, chunk_no int, chunk string, head array<int>, tail array<int>",
    )
    in_text = "PARTITION BY id, text_hash ORDER BY chunk_no"
    # Behind the first overlap without agreement nothing is certain, so no later cut counts.
    return (
        seen.selectExpr("*", f"array_min(array_intersect(tail, lead(head) OVER ({in_text}))) AS agreed")
        .selectExpr("*", f"min(agreed IS NOT NULL) OVER ({in_text}) AS certain")
        .selectExpr("*", "CASE WHEN certain THEN agreed END AS cut")
        .selectExpr("*", f"lag(cut) OVER ({in_text}) AS cut_before", f"count(cut) OVER ({in_text}) - if(cut IS NULL, 0, 1) AS piece_no")
        .selectExpr(
            "id", "text_hash", "copies", "chunk_no", "piece_no",
            f"coalesce(cut_before, chunk_no * {chunk}) AS begin", f"coalesce(cut, (chunk_no + 1) * {chunk}) AS stop", "chunk",
        )
        .selectExpr(
            "id", "text_hash", "copies", "piece_no", "chunk_no",
            f"substring(chunk, begin - chunk_no * {chunk} + 1, stop - begin) AS part",
        )
        .groupBy("id", "text_hash", "copies", "piece_no")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk_no", "part"))), lambda x: x["part"]), "").alias("text"))
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 50_000,
    overlap_chars: int = 1_000,
) -> DataFrame:
    """One row ``(id, token_ids)`` per row of ``docs``; null text counts as empty and has no tokens.

    Text that looks like a special token is ordinary text.  Repeated rows each get a row.
    """
    if overlap_chars >= chunk_chars:
        raise ValueError("chunks must be longer than their overlap")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), text_of(docs, text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    is_long: Column = F.char_length("text") > chunk_chars + overlap_chars
    encode = lambda batches: _encode(batches, vocabulary)
    short = texts.where(~is_long).mapInArrow(encode, f"id {kind}, token_ids array<int>")
    pieces = _cut_long_texts(texts.where(is_long), vocabulary.pattern, chunk_chars, overlap_chars)
    long = (
        pieces.mapInArrow(encode, f"id {kind}, text_hash bigint, copies bigint, piece_no bigint, token_ids array<int>")
        .groupBy("id", "text_hash", "copies")
        .agg(F.array_sort(F.collect_list(F.struct("piece_no", "token_ids"))).alias("pieces"))
        .select("id", F.flatten("pieces.token_ids").alias("token_ids"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("id", "token_ids")
    )
    return short.unionByName(long)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (with ``token_ids``) and the text's bytes as ``decoded``; no ids, or null, give no bytes."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(lambda batches: _decode(batches, vocabulary), f"{fields}, decoded binary")
