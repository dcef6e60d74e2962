"""Groups of near-duplicate texts, by MinHash with tensored tables.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles reaches a threshold, 0.85 by default.  Plain banding needs a fresh set
of hash functions for every table.  Here two small collections of ``tables``
short keys are computed, and each pair of one key from either collection forms
the key of one table: ``tables ** 2`` tables from ``2 * tables`` short keys.

Steps:

1. Texts are read once and reduced to set size, a fingerprint of the
   whole set, and the short keys.  Equal sets form a class, which then counts once.
2. Classes that share a table key are candidates.  In a small bucket each is
   held against each.  In a larger one, such as thousands of edits of one text,
   each is held against the bucket's most central members.  Those collide with
   most of the others, so they are the least edited.  The number of candidates
   thus grows with the bucket, not with its square.
3. Candidates are confirmed on the full sets, and links joined to components.
4. Members of large buckets may have links that the central members don't
   show.  A prefix-filtered set join finds them: similar sets share one of their
   rarest shingles.  It pairs only members of different components, so it loses
   no link that matters, and thousands of edits of one text aren't held against
   each other.

With 10 keys of 3 hashes each, a pair at similarity 0.85 shares a table with
probability 0.9998.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.chunks import text_chunks
from clickrank.llm.components import connected_components
from clickrank.llm.storage import store, text_of
from clickrank.llm.word_hashes import Words, hash_shingles, hash_words, mix

SMALL_BUCKET = 12
CENTRAL_MEMBERS = 4
# Shingles are ordered by how often their slot is hit.  Any order gives the same
# links; slots shared by chance only make for more candidates.
FREQUENCY_SLOTS = 2**22
CROSS = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class TensoredTables:
    """``tables`` short keys in each of two collections, each of ``hashes`` MinHash values."""

    tables: int = 10
    hashes: int = 3

    def short_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of ``2 * tables`` keys for each run of shingles that begins at ``starts``."""
        seeds = mix(np.arange(1, 2 * self.tables * self.hashes + 1, dtype=np.uint64)) | np.uint64(1)
        keys = np.zeros((len(starts), 2 * self.tables), np.uint64)
        for i, seed in enumerate(seeds):
            scattered = shingles * seed
            scattered ^= scattered >> np.uint64(32)
            keys[:, i // self.hashes] = mix(keys[:, i // self.hashes] + np.minimum.reduceat(scattered * seed, starts))
        return keys


def _set_ids(shingles: Words) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Size and 64-bit fingerprint of each text's set of shingles, and the sorted sets."""
    sets = [np.unique(shingles.hashes[a:b]) for a, b in zip(shingles.bounds[:-1], shingles.bounds[1:], strict=True)]
    sizes = np.array([len(x) for x in sets], np.int64)
    sums = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
    crossed = np.array([mix(x ^ CROSS).sum(dtype=np.uint64) for x in sets], np.uint64)
    return sizes, mix(mix(sums) + crossed * np.uint64(3) + sizes.astype(np.uint64)).view(np.int64), sets


def _describe(batches: Iterator[pa.RecordBatch], shingle_words: int, tables: TensoredTables) -> Iterator[pa.RecordBatch]:
    for part in text_chunks(batches):
        shingles = hash_shingles(hash_words(part.column("text")), shingle_words)
        sizes, set_ids, _ = _set_ids(shingles)
        filled = sizes > 0
        keys = np.zeros((part.num_rows, 2 * tables.tables), np.uint64)
        if filled.any():
            keys[filled] = tables.short_keys(shingles.hashes, shingles.bounds[:-1][filled])
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id"),
                pa.array(sizes),
                pa.array(set_ids),
                pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
            ],
            ["id", "n_shingles", "set_id", "keys"],
        )


def _confirm(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of the rows (a, b, text_a, text_b), the pairs (a, b) whose full sets are similar enough."""
    for part in text_chunks(batches):
        sides = []
        for side in "ab":
            _, set_ids, sets = _set_ids(hash_shingles(hash_words(part.column(f"text_{side}")), shingle_words))
            sides.append((set_ids == part.column(side).to_numpy(), sets))
        (own_a, sets_a), (own_b, sets_b) = sides
        linked = own_a & own_b  # an id that repeats with another text brings rows of that text, too
        for i in np.flatnonzero(linked):
            both = len(np.intersect1d(sets_a[i], sets_b[i], assume_unique=True))
            linked[i] = 100 * both >= percent * (len(sets_a[i]) + len(sets_b[i]) - both)
        yield part.select(["a", "b"]).filter(pa.array(linked))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in text_chunks(batches):
        shingles = hash_shingles(hash_words(part.column("text")), shingle_words)
        slots, hits = np.unique(_slots(shingles.hashes), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(hits)], ["slot", "hits"])


def _rarest_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int, frequency: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each text, its rarest shingles: so many that every similar enough set has one of them among its own."""
    for part in text_chunks(batches):
        sizes, set_ids, sets = _set_ids(hash_shingles(hash_words(part.column("text")), shingle_words))
        own = np.flatnonzero(set_ids == part.column("set_id").to_numpy())
        rarest = [
            sets[i][np.argsort(frequency[_slots(sets[i])], kind="stable")[: sizes[i] + 1 + (-percent * sizes[i] // 100)]]
            for i in own
        ]
        lengths = [len(x) for x in rarest]
        rows = part.select(["set_id", "component", "members"]).take(pa.array(np.repeat(own, lengths)))
        places = np.concatenate([np.arange(n) for n in lengths]) if lengths else np.zeros(0, np.int64)
        shingles = np.concatenate(rarest).view(np.int64) if lengths else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(np.repeat(sizes[own], lengths)), pa.array(places, pa.int64()), pa.array(shingles)],
            [*rows.schema.names, "n_shingles", "place", "shingle"],
        )


def _shared_keys(classes: DataFrame, tables: TensoredTables) -> DataFrame:
    """Rows ``(key, id, size)``: the table keys of each class that others have, too, and how many have them."""
    n = tables.tables
    pair_keys = F.expr(
        f"flatten(transform(slice(keys, 1, {n}), (x, i) -> transform(slice(keys, {n + 1}, {n}), (y, j) -> xxhash64(x, y, i, j))))"
    )
    rows = classes.select("id", F.explode(pair_keys).alias("key"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return store(rows.join(sizes, "key"), "shared-keys")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of class ids with a < b, each once: all of small buckets, those with central members of large ones."""
    small = buckets.where(F.col("size") <= SMALL_BUCKET).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    within = small.select("ids").distinct().select(
        F.explode(
            F.expr("flatten(transform(ids, (x, i) -> transform(slice(ids, i + 2, size(ids)), y -> struct(x AS a, y AS b))))")
        ).alias("pair")
    ).select("pair.*")

    large = buckets.where(F.col("size") > SMALL_BUCKET)
    central = large.join(large.groupBy("id").agg(F.sum("size").alias("met")), "id")
    part = F.pmod(F.xxhash64("id"), F.lit(CENTRAL_MEMBERS))
    leaders = central.groupBy("key").agg(
        F.array_compact(
            F.array(*(F.max(F.when(part == i, F.struct("met", "id"))) for i in range(CENTRAL_MEMBERS)))
        ).alias("leaders")
    )
    to_leaders = (
        large.join(leaders, "key")
        .select("id", F.col("leaders.id").alias("leaders"))
        .distinct()  # the buckets of one group mostly have the same leaders
        .select("id", F.explode("leaders").alias("leader"))
        .where("id != leader")
        .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    )
    return within.unionByName(to_leaders).distinct()


def _candidates_across_components(
    buckets: DataFrame, components: DataFrame, compared: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Pairs ``(a, b)`` of members of large buckets that may be similar enough and are in different components."""
    crowded = buckets.where(F.col("size") > SMALL_BUCKET).select(F.col("id").alias("set_id")).distinct()
    members = crowded.join(components, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component")
    )
    members = members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component")
    texts = store(compared.join(members, "set_id").select("set_id", "component", "members", "text"), "crowded-texts")

    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    hits = (
        texts.select("text")
        .mapInArrow(lambda batches: _count_slots(batches, shingle_words), "slot bigint, hits bigint")
        .groupBy("slot")
        .agg(F.sum("hits").alias("hits"))
        .where(F.col("hits") > 1)
        .toArrow()  # one row per slot at most
    )
    frequency[hits["slot"].to_numpy()] = hits["hits"].to_numpy()
    rarest = store(
        texts.mapInArrow(
            lambda batches: _rarest_shingles(batches, shingle_words, percent, frequency),
            "set_id bigint, component bigint, members bigint, n_shingles bigint, place bigint, shingle bigint",
        ),
        "rarest-shingles",
    )
    # Of the components that share a shingle, the largest isn't held against itself.
    shared = (
        rarest.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("members", "component")).alias("largest"))
        .where("low != high")
        .select("shingle", F.col("largest.component").alias("largest"))
    )
    a = rarest.join(shared, "shingle").where("component != largest").alias("a")
    # From their first common shingle on, both sets must have enough left to reach the similarity.
    left = F.least(F.expr("a.n_shingles - a.place"), F.expr("b.n_shingles - b.place"))
    enough = left * (100 + percent) >= F.expr("a.n_shingles + b.n_shingles") * percent
    return (
        a.join(rarest.alias("b"), (F.expr("a.shingle = b.shingle AND a.component != b.component")) & enough)
        .select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 85,
    tables: TensoredTables = TensoredTables(),
) -> DataFrame:
    """One row ``(id, n_shingles, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that links reach.  A text without words,
    or null, has no shingles and is linked with nothing.  Ids are integers.
    Rows that repeat an id each get a row; a row with a null id gets a null
    component.  Other columns aren't read.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), text_of(docs, text_column).alias("text"))
    described = store(
        texts.mapInArrow(
            lambda batches: _describe(batches, shingle_words, tables),
            "id bigint, n_shingles bigint, set_id bigint, keys array<bigint>",
        ),
        "shingle-sets",
    )
    classes = store(
        described.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("keys").alias("keys")),
        "equal-sets",
    )
    buckets = _shared_keys(classes.select(F.col("set_id").alias("id"), "keys"), tables)
    pairs = store(_candidates(buckets), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes, "set_id")
    compared = store(
        texts.join(wanted.select(F.col("first_id").alias("id"), "set_id"), "id").select("set_id", "text"), "candidate-texts"
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(compared.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(compared.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(lambda batches: _confirm(batches, shingle_words, percent), "a bigint, b bigint")
        )

    components = store(connected_components(confirmed(pairs)), "components")
    across = store(_candidates_across_components(buckets, components, compared, shingle_words, percent), "candidates-across")
    components = connected_components(components.toDF("a", "b").unionByName(confirmed(across)))
    members = classes.drop("keys").join(components, F.col("set_id") == F.col("node"), "left")
    root = F.coalesce("component", "set_id")
    smallest = members.groupBy(root.alias("root")).agg(F.min("first_id").alias("component_id"))
    # Only sets that occur twice or have links; the rest are their own component.
    groups = store(
        members.where("copies > 1 OR component IS NOT NULL")
        .select("set_id", root.alias("root"))
        .join(smallest, "root")
        .select("set_id", "component_id"),
        "groups",
    )
    return described.join(groups, "set_id", "left").select(
        "id", "n_shingles", F.coalesce(F.when(F.col("id").isNotNull(), F.col("component_id")), "id").alias("component_id")
    )
