"""The SQL hot-items ranking delivered as a changelog of additions and removals.

Each micro-batch of arriving behaviour files changes the ranking of the
windows its page views fall in.  The job stores every micro-batch's pane
counts in a folder of its own and ranks the touched windows twice with the
same SQL statement: over earlier micro-batches, and over those plus the new
one.  The difference is written as (is_add, window_end_ms, item_id, cnt,
row_num) rows under the micro-batch id.  A file may thus arrive in parts, and
its lines need no numbers.

Both rankings are recomputed from the stored counts, never from a mutable
result table, so a micro-batch replayed after a failure writes the same
changes again.  Summed over all micro-batches the changes net to the exact
ranking of every row read: nothing is late, since no window is ever closed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank.functions.windows import SlidingWindows
from clickrank.operators.ranking import changelog
from clickrank.operators.upsert import page_views
from clickrank.operators.window_counts import pane_counts, window_sums
from clickrank.plans.items import rank_counts_statement
from clickrank.streaming.windowed import BATCH_ID_COLUMN

PANE_SCHEMA = f"pane bigint, item_id bigint, pane_cnt bigint, {BATCH_ID_COLUMN} bigint"


def _ranking(counts: DataFrame, view: str, n: int) -> DataFrame:
    counts.createOrReplaceTempView(view)
    return counts.sparkSession.sql(rank_counts_statement(view, n))


def hot_items_changelog_stream(
    lines: DataFrame, table_root: str, output: str, checkpoint: str, *, n: int = 5,
    size="1 hour", slide="5 minutes", trigger: dict | None = None,
) -> StreamingQuery:
    """Start the changelog job over a stream of behaviour line files."""
    panes_path = os.path.join(table_root, "panes")
    geometry = SlidingWindows.of(size, slide)
    reach = geometry.size_us // geometry.pane_us - 1

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = pane_counts(page_views(batch), "item_id", geometry)
        new.write.mode("overwrite").parquet(os.path.join(panes_path, f"{BATCH_ID_COLUMN}={batch_id}"))
        stored = spark.read.schema(PANE_SCHEMA).parquet(panes_path).where(F.col(BATCH_ID_COLUMN) <= batch_id)

        # Only windows that hold a new page view can change, and they reach a little beyond its pane.
        touched = stored.where(F.col(BATCH_ID_COLUMN) == batch_id).select("pane").distinct()
        windows = touched.select(F.explode(geometry.window_ends_ms(F.col("pane"))).alias("window_end_ms")).distinct()
        near = touched.select(F.explode(F.sequence(F.col("pane") - reach, F.col("pane") + reach)).alias("pane")).distinct()
        counts = window_sums(
            stored.join(F.broadcast(near), "pane", "left_semi").withColumn(
                "earlier_cnt", F.when(F.col(BATCH_ID_COLUMN) < batch_id, F.col("pane_cnt")).otherwise(0)
            ),
            "item_id", geometry, {"cnt": "pane_cnt", "cnt_before": "earlier_cnt"},
        ).join(F.broadcast(windows), "window_end_ms", "left_semi")

        earlier = counts.where(F.col("cnt_before") > 0).select("window_end_ms", "item_id", F.col("cnt_before").alias("cnt"))
        before = _ranking(earlier, "ranking_before", n)
        after = _ranking(counts.select("window_end_ms", "item_id", "cnt"), "ranking_after", n)
        changes = changelog(before, after)
        changes.write.mode("overwrite").parquet(f"{output}/{BATCH_ID_COLUMN}={batch_id}")

    return (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_changelog(spark, output: str) -> DataFrame:
    """All changes in emission order: by micro-batch, removals before additions."""
    return (
        spark.read.parquet(output)
        .orderBy(BATCH_ID_COLUMN, "is_add", "window_end_ms", "row_num")
        .select("is_add", "window_end_ms", "item_id", "cnt", "row_num")
    )
