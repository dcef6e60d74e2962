"""Passages of benchmark items inside documents, in plain column expressions.

Words are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.
An item is cut into windows of ten consecutive words; a shorter item is one
window.  Every document word inside an occurrence of a window is hit.

The join is prefix-filtered.  A document that holds a window holds each of its
words, so it is enough to look for one: the word that is rarest in the corpus.
Where that word stands in a document fixes where the window would begin and
end.  Windows that don't fit into the document there are dropped, the others
compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.storage import store, text_of

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Windows are broadcast in blocks of this size, however large the benchmark is.
BLOCK_BYTES = 32 * 2**20


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and everything else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window_words: int, *, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct rows ``(item_id, words)``: every window of every item."""
    return (
        items.select(F.col(f"`{id_column}`").cast("string").alias("item_id"), words_of(text_of(items, text_column)).alias("all"))
        .where("size(all) > 0")
        .select("item_id", "all", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1)))).alias("at"))
        .select("item_id", F.slice("all", F.col("at"), F.lit(window_words)).alias("words"))
        .distinct()
    )


def _with_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` with their rarest corpus word as ``word`` and its 0-based place as ``place``."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    # Counted before they are joined, so that a frequent word leaves each task as one row.
    # (Spark would move a semi join below the count.)
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(vocabulary, "word")
    placed = windows.select("item_id", "words", F.posexplode("words").alias("place", "word"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("item_id", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
        .where("rarest.n > 0")  # else no document has the word, nor the window
        .select("item_id", "words", "rarest.word", "rarest.place")
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row ``(id, n_words, hit_places, item_ids)`` per row of ``docs``.

    ``hit_places`` lists the 0-based places of hit words, ``item_ids`` the items
    with a window in the text, sorted as strings.  Null or empty texts have no
    words and no hits.  Items without text count for nothing; an item without
    an id marks words but isn't listed.  Rows that repeat are judged alike.
    """
    text = text_of(docs, text_column)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_hash"), words_of(text).alias("words"))
    windows = store(_with_rarest_word(item_windows(items, window_words), texts), "windows")
    bytes_ = windows.agg(F.sum(F.octet_length(F.array_join("words", " ")) + 100)).first()[0] or 0
    blocks = bytes_ // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        part = part.select("item_id", "place", "word", F.col("words").alias("window"))
        begin = F.col("at") - F.col("place")
        found.append(
            texts.select("id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
            .join(F.broadcast(part), "word")
            .where((begin >= 0) & (begin + F.size("window") <= F.size("words")))
            .where(F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            .select("id", "text_hash", begin.alias("begin"), (begin + F.size("window") - 1).alias("last"), "item_id")
        )
    hits = (
        reduce(DataFrame.unionByName, found)
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("begin", "last")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .select(
            F.col("id").alias("hit_id"),
            F.col("text_hash").alias("hit_text"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["last"]))))).alias("hit_places"),
            "item_ids",
        )
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_text"))
    return texts.select("id", "text_hash", F.size("words").cast("bigint").alias("n_words")).join(hits, same, "left").select(
        "id",
        "n_words",
        F.coalesce("hit_places", F.array().cast("array<int>")).alias("hit_places"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
