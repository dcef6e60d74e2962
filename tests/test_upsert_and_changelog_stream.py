"""Stored tables merged load by load, and the ranking changelog stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickrank.operators.ingest import behavior_events
from clickrank.operators.ranking import top_n_per_window
from clickrank.operators.upsert import apply_load, read_counts, read_leaderboard
from clickrank.operators.window_counts import sliding_window_counts
from tests.rows import F1_LINES, lines_df


def batch_ranking(spark, lines):
    events = behavior_events(lines, "drop")
    return top_n_per_window(sliding_window_counts(events, "item_id", where=F.col("behavior") == "pv"), "item_id", 5)


def test_loads_in_any_order_and_redelivered_give_the_full_result(spark):
    first = lines_df(spark, F1_LINES[:6], "a.csv")
    second = lines_df(spark, F1_LINES[6:] + ["9,106,3,pv,1704067800"], "b.csv")
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    apply_load(spark, second, root, n=5)
    apply_load(spark, first, root, n=5)
    after_two = sorted(map(tuple, read_leaderboard(spark, root).collect()))
    apply_load(spark, second, root, n=5)
    assert sorted(map(tuple, read_leaderboard(spark, root).collect())) == after_two
    everything = first.unionByName(second)
    assert after_two == sorted(map(tuple, batch_ranking(spark, everything).collect()))
    counts = sliding_window_counts(behavior_events(everything, "drop"), "item_id", where=F.col("behavior") == "pv")
    assert sorted(map(tuple, read_counts(spark, root).collect())) == sorted(map(tuple, counts.collect()))


def test_a_line_delivered_twice_in_one_load_counts_once(spark):
    doubled = lines_df(spark, F1_LINES, "a.csv").unionByName(lines_df(spark, F1_LINES[:1], "a.csv"))
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    apply_load(spark, doubled, root)
    total = read_counts(spark, root).agg(F.sum("cnt")).first()[0]
    assert total == 12 * 9


def test_a_load_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    def count(value):
        parsed.add(1)
        return value

    lines = lines_df(spark, F1_LINES, "a.csv")
    lines = lines.withColumn("value", F.udf(count, "string").asNondeterministic()("value"))
    apply_load(spark, lines, os.path.join(tempfile.mkdtemp(prefix="table-"), "t"), n=5)
    assert parsed.value == len(F1_LINES)


def counts_of(spark, root):
    return {(r.item_id, r.window_end_ms): r.cnt for r in read_counts(spark, root).collect()}


def test_a_file_split_over_loads_keeps_all_its_lines(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    lines = lines_df(spark, ["1,101,1,pv,1704067200", "1,101,1,pv,1704067201", "1,102,1,pv,1704240000"], "007")
    apply_load(spark, lines.where("line_no <= 2"), root, n=5)
    apply_load(spark, lines.where("line_no > 2"), root, n=5)
    apply_load(spark, lines.where("line_no = 1"), root, n=5)
    apply_load(spark, lines_df(spark, ["2,101,1,pv,1704067202"], "b.csv"), root, n=5)
    counts = counts_of(spark, root)
    assert len(counts) == 24
    assert {cnt for (item, _), cnt in counts.items() if item == 101} == {3}
    assert {cnt for (item, _), cnt in counts.items() if item == 102} == {1}


def test_lines_without_numbers_all_count(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    lines = lines_df(spark, ["1,101,1,pv,1704067200"] * 4, "a.csv").withColumn("line_no", F.lit(None).cast("bigint"))
    apply_load(spark, lines, root)
    assert sum(counts_of(spark, root).values()) == 48


def test_broken_times_share_a_partition_and_known_lines_change_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    # Times in milliseconds where seconds belong, made up for the test.
    lines = lines_df(spark, ["1,7,1,pv,1704067200"] + [f"1,7,1,pv,{1704067200000 + day * 86400}" for day in range(30)])
    apply_load(spark, lines, root, n=5)
    folders = {name for name in os.listdir(os.path.join(root, "counts")) if name.startswith("window_day=")}
    assert len(folders) == 2 and read_counts(spark, root).count() == 31 * 12
    files = {(at, name) for at, _, names in os.walk(os.path.join(root, "counts")) for name in names}
    apply_load(spark, lines, root, n=5)
    assert files == {(at, name) for at, _, names in os.walk(os.path.join(root, "counts")) for name in names}


def test_a_leaderboard_kept_from_the_second_load_on_holds_the_first_too(spark, tmp_path):
    root = str(tmp_path / "table")
    apply_load(spark, lines_df(spark, ["1,101,1,pv,1704067200"], "a.csv"), root)
    apply_load(spark, lines_df(spark, ["1,102,1,pv,1704240000"], "b.csv"), root, n=5)
    assert {r.item_id for r in read_leaderboard(spark, root).collect()} == {101, 102}
