"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.storage import store


def _smallest_seen(links: DataFrame) -> DataFrame:
    """``links`` with the smallest id that node ``a`` sees, itself included, as ``root``."""
    return links.join(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links`` (a, b); component is its smallest node.

    Each pass hangs the larger neighbours of every node on the smallest id it
    sees, then does the same for the smaller ones, until every node hangs
    directly on the smallest node of its component.  The number of passes grows
    with the logarithm of the longest chain.  Minima are taken before the
    shuffle, so a node with very many links is no burden.  Links to itself and
    repeated links don't matter; a node that is null has no component.
    """
    links = store(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _smallest_seen(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        down = _smallest_seen(links.where("a > b"))
        links = store(
            down.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(down.select("a", F.col("root").alias("b")))
            .where("a != b")
            .distinct(),
            "links",
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
