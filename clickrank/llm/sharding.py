"""Shards by jump consistent hashing, in plain column expressions.

A row's shard follows from its key and the number of shards alone; there is no
table of shards to keep.  Adding a shard moves only the rows that land in it,
one in ``shards + 1`` on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.storage import text_of

# The multiplier of the published algorithm's generator, which works modulo 2^64.
MULTIPLIER = "2862933555777941757"
TWO_64 = "18446744073709551616"
# Jumps needed grow with the logarithm of the shard count: about 22 for 2^31
# shards.  More than 128 are less likely than 10^-50.
MOST_JUMPS = 128
NUMBERING_PARTS = 4096


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a 64-bit ``key``; null counts as key 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    unsigned = F.pmod(F.coalesce(key, F.lit(0)).cast("decimal(38,0)"), F.lit(TWO_64).cast("decimal(38,0)"))
    start = F.struct(
        unsigned.cast("decimal(20,0)").alias("state"), F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next")
    )

    def jump(at: Column, _: Column) -> Column:
        product = at["state"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + F.lit(1).cast("decimal(1,0)")
        state = F.pmod(product, F.lit(TWO_64).cast("decimal(20,0)")).cast("decimal(20,0)")
        draw = F.floor(state / F.lit(2**33).cast("decimal(10,0)")).cast("double") + 1
        target = F.floor((at["next"] + 1).cast("double") * (F.lit(float(2**31)) / draw)).cast("bigint")
        return F.when(
            at["next"] < shards, F.struct(state.alias("state"), at["next"].alias("shard"), target.alias("next"))
        ).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump)["shard"].cast("int")


def shard_key(docs: DataFrame, column: str) -> Column:
    """The column itself if it holds integers, else a 64-bit hash of it."""
    whole = isinstance(docs.schema[column].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    return F.col(f"`{column}`").cast("bigint") if whole else F.xxhash64(F.col(f"`{column}`"))


def assign_shards(
    docs: DataFrame, shards: int, *, id_column: str = "doc_id", text_column: str = "text", overhead: int = 16
) -> DataFrame:
    """One row ``(id, size, text_crc32, shard, slot, grown_shard)`` per row of ``docs``.

    ``size`` is the text's UTF-8 length plus ``overhead``; null text counts as
    empty.  ``slot`` numbers a shard's rows from 0 without gaps.
    ``grown_shard`` is the shard after one more is added.  Rows that repeat a
    key share its shard and get slots of their own; null keys count as key 0.

    No shard is numbered in one piece: its rows fall into parts by hash, each
    part is numbered by itself and starts where the parts before it end.  The
    table of starts has at most ``shards * 4096`` rows.
    """
    key = shard_key(docs, id_column)
    text = text_of(docs, text_column)
    keyed = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        (F.octet_length(text) + overhead).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_hash(key, shards).alias("shard"),
        jump_hash(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(NUMBERING_PARTS)).alias("part"),
    )
    starts = (
        keyed.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .selectExpr("shard", "part", "sum(rows) OVER (PARTITION BY shard ORDER BY part) - rows AS first_slot")
    )
    return (
        keyed.selectExpr("*", "row_number() OVER (PARTITION BY shard, part ORDER BY id, text_crc32, size) - 1 AS place")
        .join(F.broadcast(starts), ["shard", "part"])
        .select("id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"), "grown_shard")
    )
