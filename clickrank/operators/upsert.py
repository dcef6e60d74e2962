"""Stored window-count and leaderboard tables kept up to date load by load.

A stored table lives in a folder with three Parquet tables:

- ``views``: the page views of every load, partitioned by day.  A line is known
  by source_file and line_no and is added once, however files are split over
  loads and however often they are delivered.  Lines without a number can't be
  told apart and are added each time.
- ``counts``: one row per (window_end_ms, item_id) with the count over all
  delivered lines, partitioned by window day.
- ``leaderboard``: one row per (window_end_ms, row_num), the top N items of
  every window, partitioned by window day.

All days before 1970 share one partition, and so do those from 2100 on: lines with
broken times would otherwise make a tiny partition for each day they name.

After a load only the window days that its new lines touch are worked out again,
from the page views of the days that reach into them.  They are written with
dynamic partition overwrite.  ``merged`` notes which loads each table holds, so a
load that failed half-way is caught up by the next one.  Loads of one table must be
applied one at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import PAGE_VIEW
from clickrank.functions.durations import to_micros
from clickrank.functions.numbers import floor_div
from clickrank.operators.ingest import behavior_events
from clickrank.operators.ranking import top_n_of_all
from clickrank.operators.window_counts import sliding_window_counts
from clickrank.plans.sql_parts import behavior_parsed, ranked, sliding_counts
from clickrank.sources.sinks import store

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 1_000 * MILLIS_PER_DAY
VIEWS = "views"
COUNTS = "counts"
LEADERBOARD = "leaderboard"
MERGED = "merged"
# Days since 1970 that have a partition of their own; those beyond share the next one on either side.
FIRST_DAY, LAST_DAY = 0, 47_481
# A task writes so many partitions side by side, each with a buffer of so many bytes, instead of sorting its rows by partition.
OPEN_FILES, FILE_BUFFER = 16, 16 * 1024 * 1024
# Partition columns are part of the schemas, so Spark never guesses their types.
VIEW_SCHEMA = "source_file string, line_no bigint, item_id bigint, ts timestamp, load_id string, day bigint"
MERGED_SCHEMA = "load_id string"
COUNT_SCHEMA = "window_end_ms bigint, item_id bigint, cnt bigint, window_day bigint"
LEADERBOARD_SCHEMA = "window_end_ms bigint, row_num bigint, item_id bigint, cnt bigint, window_day bigint"


def _partition_day(day: Column) -> Column:
    return F.greatest(F.least(day, F.lit(LAST_DAY + 1)), F.lit(FIRST_DAY - 1)).cast("bigint")


def window_day(column: str = "window_end_ms") -> Column:
    return _partition_day(floor_div(F.col(column), MILLIS_PER_DAY))


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FILES))
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", FILE_BUFFER)
            .partitionBy(*partition_by)
            .parquet(path)
        )
    finally:
        conf.set(name, before)


def page_views(load_lines: DataFrame) -> DataFrame:
    """The page views among one load's lines: (source_file, line_no, item_id, ts)."""
    views = behavior_events(load_lines, on_error="drop").where(F.col("behavior") == PAGE_VIEW)
    return views.select("source_file", "line_no", "item_id", "ts")


def _stored(spark: SparkSession, path: str, schema: str, *partition_by: str) -> DataFrame:
    """The table at ``path``, made without rows if there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _add_new_lines(spark: SparkSession, load_lines: DataFrame, views_path: str) -> None:
    """Append the load's page views whose lines aren't stored yet."""
    load = store(page_views(load_lines), "load")  # lines are parsed once, though their views are read several times
    day = _partition_day(floor_div(F.unix_micros("ts"), MICROS_PER_DAY)).alias("day")
    days = [row.day for row in load.select(day).distinct().collect()]
    known = _stored(spark, views_path, VIEW_SCHEMA, "day").where(F.col("day").isin(days)).select(*load.columns, F.lit(True).alias("known"))
    numbered = F.col("line_no").isNotNull()
    # One grouping finds repeats within the load and lines already stored.  It hashes, as no text is carried along.
    new = (
        load.withColumn("known", F.lit(False)).unionByName(known).where(numbered)
        .groupBy("source_file", "line_no")
        .agg(F.first("item_id").alias("item_id"), F.first("ts").alias("ts"), F.max("known").alias("known"))
        .where(~F.col("known"))
    )
    rows = new.drop("known").unionByName(load.where(~numbered)).select("*", F.lit(uuid.uuid4().hex).alias("load_id"), day)
    rows.write.mode("append").partitionBy("day").parquet(views_path)


def _catch_up(spark: SparkSession, table_root: str, table: str, reach: int, rows_of) -> None:
    """Write the window days of ``table`` again that loads it doesn't hold yet touch; ``rows_of`` gives their rows."""
    merged_path = os.path.join(table_root, MERGED, table)
    views = spark.read.schema(VIEW_SCHEMA).parquet(os.path.join(table_root, VIEWS))
    missing = views.select("load_id", "day").distinct().join(_stored(spark, merged_path, MERGED_SCHEMA), "load_id", "left_anti").collect()
    if not missing:
        return
    # A view lies in windows that end on its own day or up to a window's length later.
    days = sorted({row.day + i for row in missing for i in range(reach + 1)})
    rows = rows_of(days).withColumn("window_day", window_day()).where(F.col("window_day").isin(days))
    overwrite_partitions(rows, os.path.join(table_root, table), "window_day")
    loads = sorted({(row.load_id,) for row in missing})
    spark.createDataFrame(loads, MERGED_SCHEMA).coalesce(1).write.mode("append").parquet(merged_path)


def apply_load(
    spark: SparkSession, load_lines: DataFrame, table_root: str, *, n: int | None = None,
    size="1 hour", slide="5 minutes",
) -> None:
    """Merge one load of lines into the stored tables under ``table_root``.

    Updates ``counts`` always and ``leaderboard`` when ``n`` is given.  A load
    whose lines are all stored changes nothing.
    """
    views_path, counts_path = os.path.join(table_root, VIEWS), os.path.join(table_root, COUNTS)
    reach = -(-to_micros(size) // MICROS_PER_DAY)
    _add_new_lines(spark, load_lines, views_path)

    def counts(days: list[int]) -> DataFrame:
        # Windows of these days hold views from as many days before.
        needed = sorted({day - i for day in days for i in range(reach + 1)})
        views = spark.read.schema(VIEW_SCHEMA).parquet(views_path).where(F.col("day").isin(needed))
        return sliding_window_counts(views, "item_id", size=size, slide=slide)

    def leaders(days: list[int]) -> DataFrame:
        changed = spark.read.schema(COUNT_SCHEMA).parquet(counts_path).where(F.col("window_day").isin(days))
        return top_n_of_all(changed.drop("window_day"), "item_id", n)

    _catch_up(spark, table_root, COUNTS, reach, counts)
    if n is not None:
        _catch_up(spark, table_root, LEADERBOARD, reach, leaders)


def read_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored counts (window_end_ms, item_id, cnt)."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(os.path.join(table_root, COUNTS))
    return counts.select("window_end_ms", "item_id", "cnt")


def read_leaderboard(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored leaderboard (window_end_ms, item_id, cnt, row_num)."""
    board = spark.read.schema(LEADERBOARD_SCHEMA).parquet(os.path.join(table_root, LEADERBOARD))
    return board.select("window_end_ms", "item_id", "cnt", "row_num")


# What the stored tables hold after every load, in plain SQL over the line table:
# the counts and ranking of page views over distinct lines (a line is its
# source_file and line_no).  The tests compare the stored tables with these.
DISTINCT_LINES = "distinct_lines AS (SELECT DISTINCT source_file, line_no, value FROM behavior_lines),"

STORED_COUNTS_SQL = f"""WITH {DISTINCT_LINES} {behavior_parsed("distinct_lines")},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv')
{sliding_counts("pv", "item_id")}"""

STORED_LEADERBOARD_SQL = f"""WITH {DISTINCT_LINES} {behavior_parsed("distinct_lines")},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "item_id")})
SELECT window_end_ms, item_id, cnt, row_num FROM ({ranked("counts", "item_id")})"""
