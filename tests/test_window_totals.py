"""Window counts made from running totals, and rankings without low counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickrank.functions.windows import SlidingWindows
from clickrank.operators.ranking import drop_low_counts, top_n_of_all, top_n_per_window
from clickrank.operators.window_counts import window_sums
from clickrank.plans.items import item_window_counts_statement


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("1 hour", "25 minutes"), ("1 day", "1 hour"), ("5 minutes", "5 minutes")])
def test_running_totals_equal_a_count_of_every_window(spark, size, slide):
    chance = random.Random(7)
    events = [(chance.choice([1, 2, None]), chance.randrange(-90_000, 200_000)) for _ in range(300)]
    g = SlidingWindows.of(size, slide)
    size_s, slide_s = g.size_us // 10**6, g.slide_us // 10**6
    expected = Counter(
        ((start + size_s) * 1000, item)
        for item, t in events
        for start in range((t // slide_s) * slide_s, t - size_s, -slide_s)
    )
    panes = spark.createDataFrame([(item, t * 10**6 // g.pane_us, 1) for item, t in events], "item_id long, pane long, pane_cnt long")
    rows = window_sums(panes, "item_id", g, {"cnt": "pane_cnt"}).collect()
    assert len(rows) == len(expected) and {(r.window_end_ms, r.item_id): r.cnt for r in rows} == expected
    spark.createDataFrame([(item, t, "pv") for item, t in events], "item_id long, t long, behavior string").withColumn(
        "ts", F.timestamp_seconds("t")
    ).createOrReplaceTempView("some_events")
    rows = spark.sql(item_window_counts_statement("some_events", size, slide)).collect()
    assert len(rows) == len(expected) and {(r.window_end_ms, r.item_id): r.cnt for r in rows} == expected


def test_low_counts_are_dropped_before_a_ranking_and_ties_stay(spark):
    rows = [(w, item, cnt) for w in (1, 2) for item, cnt in enumerate([9] * 4 + [8] * 3 + [1] * 2000)] + [(3, 5, 1), (3, 6, 2)]
    counts = spark.createDataFrame(rows, "window_end_ms long, item_id long, cnt long")
    assert drop_low_counts(counts, "item_id").count() < 100
    ranked = sorted(map(tuple, top_n_of_all(counts, "item_id").collect()))
    assert ranked == sorted(map(tuple, top_n_per_window(counts, "item_id").collect())) and len(ranked) == 12
