"""Exact duplicates in two passes around a Bloom filter, in plain column expressions.

Texts are equal if they are identical once each run of ASCII white space is one
space.  The first pass counts hashes per filter slot and keeps the slots hit
more than once.  The second tests every row against them.  A row with a slot
of its own has no copy and passes straight through; only the others, the copies
and a few per cent of false alarms, are shuffled and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.storage import store, text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLOTS_PER_ROW = 16
# The filter is broadcast: 128 MB at most.  A fuller filter only lets more rows
# take the shuffle; results stay the same.
MOST_SLOTS = 2**30
BITS_PER_BITMAP = 32768


def normal_text(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, " ")


def _slots(fingerprint: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(fingerprint, F.lit(i)), F.lit(slots)) for i in range(2)]


def _repeated_slots(fingerprints: DataFrame, slots: int) -> DataFrame:
    """Bitmaps ``(bitmap_no, bits)`` of the slots that more than one row falls into."""
    return (
        fingerprints.select(F.explode(F.array(*_slots(F.col("fingerprint"), slots))).alias("slot"))
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where("hits > 1")
        .groupBy(F.expr(f"slot div {BITS_PER_BITMAP}").alias("bitmap_no"))
        .agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(BITS_PER_BITMAP))).alias("bits"))
    )


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.expr("0") + F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1, F.lit(False))


def mark_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, text, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Of equal texts the one with the smallest id stays.  Null text counts as
    empty.  Rows without an id never stay if an equal text has one.  Rows that
    repeat both id and text are copies of each other and share one decision.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    normal = normal_text(text_of(texts, "text"))
    slots = min(MOST_SLOTS, max(BITS_PER_BITMAP, SLOTS_PER_ROW * docs.count()))
    fingerprints = store(texts.select("id", F.unhex(F.sha2(normal, 256)).alias("fingerprint")), "fingerprints")
    repeated = F.broadcast(store(_repeated_slots(fingerprints, slots), "repeated-slots"))

    def tested(rows: DataFrame) -> DataFrame:
        for i, slot in enumerate(_slots(F.col("fingerprint"), slots)):
            bitmaps = repeated.select(F.col("bitmap_no").alias(f"no_{i}"), F.col("bits").alias(f"bits_{i}"))
            rows = rows.withColumn(f"slot_{i}", slot).join(
                bitmaps, F.expr(f"slot_{i} div {BITS_PER_BITMAP}") == F.col(f"no_{i}"), "left"
            )
        hit = [_is_set(F.col(f"bits_{i}"), F.pmod(F.col(f"slot_{i}"), F.lit(BITS_PER_BITMAP))) for i in range(2)]
        return rows.withColumn("suspect", hit[0] & hit[1])

    groups = store(
        tested(fingerprints)
        .where("suspect")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "copy-groups",
    )
    marked = tested(texts.withColumn("fingerprint", F.unhex(F.sha2(normal, 256))))
    alone = marked.where("NOT suspect").select("id", "text", "fingerprint", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    shared = marked.where("suspect").select("id", "text", "fingerprint").join(groups, "fingerprint")
    return alone.unionByName(shared).select(
        "id",
        "text",
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("fingerprint")).alias("text_sha256"),
    )
