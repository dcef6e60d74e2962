"""Top-N per window, and changelogs between two rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Groups of keys for each rank asked for, when low counts are dropped before a ranking.
GROUPS_PER_RANK = 4


def top_n_per_window(
    counts: DataFrame,
    key: str,
    n: int = 5,
    *,
    partition_by: str | Sequence[str] = "window_end_ms",
    count_col: str = "cnt",
) -> DataFrame:
    """Keep the ``n`` largest counts of every window, numbered 1..k in ``row_num``.

    Order is count descending, then ``key`` ascending (strings by their UTF-8
    bytes), so ties at the cut-off resolve the same way on every run.  The
    filter sits directly on the row number so that Spark plans a
    ``WindowGroupLimit``: each task keeps only its local top ``n`` per window
    before the shuffle, so the exchange carries at most ``n`` rows per window
    and task.
    """
    partition_by = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    order = Window.partitionBy(*partition_by).orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    return ranked.select(*counts.columns, F.col("_rn").cast("bigint").alias("row_num"))


def drop_low_counts(
    counts: DataFrame, key: str, n: int = 5, *, partition_by: str | Sequence[str] = "window_end_ms",
    count_col: str = "cnt",
) -> DataFrame:
    """``counts`` without rows that can't be among their window's ``n`` largest.

    Ranking sorts all the rows it gets, and most belong to keys that are nowhere
    near the top.  Keys are hashed into a few groups and each group's largest
    count is found by an aggregate.  The ``n``-th largest of these belongs to
    ``n`` different keys, so smaller counts don't rank.  Ties stay.

    ``counts`` is read twice.  ``partition_by`` must have few enough values for
    a broadcast, as windows have.
    """
    partition_by = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS_PER_RANK * n)).alias("_group")
    largest = counts.groupBy(*partition_by, group).agg(F.max(count_col).alias("_largest"))
    nth = F.get(F.sort_array(F.collect_list("_largest"), asc=False), F.lit(n - 1))
    # Every count is at least 1, so only higher floors drop anything.
    floors = largest.groupBy(*partition_by).agg(nth.alias("_floor")).where(F.col("_floor") > 1)
    same = [counts[c].eqNullSafe(F.col(f"_of_{c}")) for c in partition_by]
    floors = floors.select(*(F.col(c).alias(f"_of_{c}") for c in partition_by), "_floor")
    return (
        counts.join(F.broadcast(floors), same, "left")
        .where(F.col("_floor").isNull() | (F.col(count_col) >= F.col("_floor")))
        .select(*(counts[c] for c in counts.columns))
    )


def top_n_of_all(
    counts: DataFrame, key: str, n: int = 5, *, partition_by: str | Sequence[str] = "window_end_ms"
) -> DataFrame:
    """``top_n_per_window`` over stored or batch counts, with low counts dropped before they are sorted."""
    return top_n_per_window(drop_low_counts(counts, key, n, partition_by=partition_by), key, n, partition_by=partition_by)


def net_changes(tagged: DataFrame, side: str = "side") -> DataFrame:
    """Rows ``(is_add, *columns)`` from rows tagged ``side`` -1 (previous) or +1 (current).

    A row's multiplicities on both sides are netted: a surplus in current is
    that many additions, a surplus in previous that many removals, equal rows
    vanish.  One aggregation, grouped by every column, does it.
    """
    columns = [c for c in tagged.columns if c != side]
    net = tagged.groupBy(*columns).agg(F.sum(side).alias("_net")).where(F.col("_net") != 0)
    return net.select(
        (F.col("_net") > 0).alias("is_add"),
        *columns,
        F.explode(F.array_repeat(F.lit(True), F.abs(F.col("_net")).cast("int"))).alias("_copy"),
    ).drop("_copy")


def changelog(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows ``(is_add, *columns)`` that turn ``previous`` into ``current``.

    Removals (``is_add`` false) are rows of ``previous`` missing from
    ``current``; additions are rows of ``current`` missing from ``previous``;
    rows in both are left out.  Both inputs are multisets with the same
    columns, so previous minus removals plus additions equals current.  One
    aggregation over the union replaces two ``exceptAll`` passes.
    """
    columns = current.columns
    tagged = previous.select(*columns, F.lit(-1).alias("side")).unionByName(
        current.select(*columns, F.lit(1).alias("side"))
    )
    return net_changes(tagged)
