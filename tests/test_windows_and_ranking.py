"""Sliding windows, top-N, report text and changelogs on small hand-made rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickrank.functions.windows import SlidingWindows
from clickrank.operators.ingest import access_log_events, behavior_events
from clickrank.operators.ranking import changelog, top_n_per_window
from clickrank.operators.report import leaderboard
from clickrank.operators.window_counts import sliding_window_counts
from tests.rows import F1_LINES, F2_LINES, lines_df, minute


def f1_counts(spark, lines=F1_LINES):
    events = behavior_events(lines_df(spark, lines))
    return sliding_window_counts(events, "item_id", where=F.col("behavior") == "pv")


def test_f1_counts_and_ranking(spark):
    counts = f1_counts(spark)
    assert counts.count() == 73
    ranked = top_n_per_window(counts, "item_id", 5)
    rows = ranked.collect()
    assert len(rows) == 61
    by_window = {}
    for r in rows:
        by_window.setdefault(r.window_end_ms, []).append((r.row_num, r.item_id, r.cnt))
    assert len(by_window) == 13
    assert sorted(by_window[minute(5)]) == [(1, 101, 2), (2, 102, 1), (3, 103, 1), (4, 104, 1), (5, 105, 1)]
    for m in range(10, 61, 5):
        assert sorted(by_window[minute(m)]) == [(1, 106, 3), (2, 101, 2), (3, 102, 1), (4, 103, 1), (5, 104, 1)]
    assert by_window[minute(65)] == [(1, 106, 2)]


def test_counts_without_keys(spark):
    events = behavior_events(lines_df(spark, F1_LINES))
    hourly = sliding_window_counts(events, [], size="1 hour", slide="1 hour")
    assert [tuple(r) for r in hourly.collect()] == [(minute(60), len(F1_LINES))]


def test_ranking_plans_a_window_group_limit_and_no_python(spark):
    plan = top_n_per_window(f1_counts(spark), "item_id", 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_f1_report_of_last_window(spark):
    report = leaderboard(top_n_per_window(f1_counts(spark), "item_id", 5), "item_id")
    row = report.where(F.col("window_end_ms") == minute(65)).first()
    assert row.report == (
        "===================窗口结束时间2024-01-01 01:05:00.0\n"
        "No1:商品ID = 106热门度2\n"
        "=====================\n\n"
    )
    assert report.count() == 13


def test_f1_changelog_before_cutoff_to_full(spark):
    cutoff_s = 1704067200 + 300
    before = [line for line in F1_LINES if int(line.rsplit(",", 1)[1]) < cutoff_s]
    previous = top_n_per_window(f1_counts(spark, before), "item_id", 5)
    current = top_n_per_window(f1_counts(spark), "item_id", 5)
    assert previous.count() == 60
    changes = changelog(previous, current).collect()
    kinds = Counter(r.is_add for r in changes)
    assert kinds[False] == 55 and kinds[True] == 56
    net = Counter(tuple(r) for r in previous.collect())
    for r in changes:
        net[tuple(r)[1:]] += 1 if r.is_add else -1
    assert +net == Counter(tuple(r) for r in current.collect())


def test_f2_hot_pages(spark):
    requests = access_log_events(lines_df(spark, F2_LINES), "drop")
    counts = sliding_window_counts(requests, "url", where=F.col("method") == "GET")
    rows = top_n_per_window(counts, "url", 5).collect()
    assert len(rows) == 37
    first = sorted((r.row_num, r.url, r.cnt) for r in rows if r.window_end_ms == minute(5))
    assert first == [(1, "/home", 2), (2, "/docs", 1), (3, "/docs?page=2", 1)]
    middle = sorted((r.row_num, r.url, r.cnt) for r in rows if r.window_end_ms == minute(30))
    assert middle == [(1, "/docs", 2), (2, "/home", 2), (3, "/docs?page=2", 1)]
    last = [(r.url, r.cnt) for r in rows if r.window_end_ms == minute(65)]
    assert last == [("/docs", 1)]


def test_fewer_keys_than_n_and_tie_order(spark):
    counts = spark.createDataFrame(
        [(1, 9, 2), (1, 3, 2), (1, 5, 1), (2, 7, 4)], "window_end_ms long, item_id long, cnt long"
    )
    rows = sorted(tuple(r) for r in top_n_per_window(counts, "item_id", 2).collect())
    assert rows == [(1, 3, 2, 1), (1, 9, 2, 2), (2, 7, 4, 1)]


def test_pane_windows_match_spark_window(spark):
    seconds = [-3601, -300, -5, -1, 0, 1, 299, 300, 301, 3599, 3600, 1704067499, 1867531016123]
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("ts"))
    for size, slide in [("1 hour", "5 minutes"), ("1 day", "1 hour"), ("10 minutes", "4 minutes")]:
        g = SlidingWindows.of(size, slide)
        mine = df.select(
            F.unix_micros("ts").alias("t"), F.explode(g.window_ends_ms(g.pane(F.col("ts")))).alias("end")
        )
        spark_windows = df.select(
            F.unix_micros("ts").alias("t"),
            F.unix_millis(F.window("ts", size, slide).getField("end")).alias("end"),
        )
        assert sorted(mine.collect()) == sorted(spark_windows.collect()), (size, slide)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(-10_000, 100_000)), min_size=1, max_size=40))
def test_counts_sum_to_twelve_per_event(spark, events):
    lines = [f"1,{item},1,pv,{ts}" for item, ts in events]
    counts = f1_counts(spark, lines)
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * len(events)
    ranked = top_n_per_window(counts, "item_id", 3).collect()
    by_window = {}
    for r in ranked:
        by_window.setdefault(r.window_end_ms, []).append(r)
    for rows in by_window.values():
        rows.sort(key=lambda r: r.row_num)
        assert [r.row_num for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.cnt >= b.cnt for a, b in zip(rows, rows[1:]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(-4_000, 8_000)), min_size=1, max_size=30))
def test_distinct_per_sliding_window_matches_brute_force(spark, events):
    from clickrank.operators.window_counts import distinct_per_window

    df = spark.createDataFrame(events, "user_id long, s long").select(
        "user_id", F.timestamp_seconds("s").alias("ts")
    )
    got = {r.window_end_ms: r.users for r in distinct_per_window(
        df, "user_id", size="10 minutes", slide="4 minutes", name="users"
    ).collect()}
    expected = {}
    for user, s in events:
        first = (s - 600) // 240 + 1
        for m in range(first, s // 240 + 1):
            if m * 240 <= s < m * 240 + 600:
                expected.setdefault((m * 240 + 600) * 1000, set()).add(user)
    assert got == {k: len(v) for k, v in expected.items()}


def test_report_prints_blocks_in_window_order(spark, capfd):
    from clickrank.operators.report import print_leaderboard

    report = leaderboard(top_n_per_window(f1_counts(spark), "item_id", 5), "item_id")
    print_leaderboard(report)
    printed = capfd.readouterr().out
    headers = [line for line in printed.splitlines() if line.startswith("=" * 19 + "窗口")]
    assert len(headers) == 13
    assert headers == sorted(headers)
    assert headers[0].endswith("2024-01-01 00:05:00.0") and headers[-1].endswith("2024-01-01 01:05:00.0")


def test_hot_items_plan_is_fully_partitioned(spark, sf0001):
    from clickrank.plans import items

    for job in (items.hot_items, items.hot_items_report, items.hot_items_changelog, items.hot_items_sql):
        df = job(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_one_pass_changelog_with_a_cut_off_inside_a_pane(spark):
    import datetime as dt
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from clickrank.plans import items

    folder = tempfile.mkdtemp(prefix="tables-")
    pq.write_table(
        pa.table({
            "value": F1_LINES,
            "source_file": ["f"] * len(F1_LINES),
            "line_no": list(range(1, len(F1_LINES) + 1)),
        }),
        os.path.join(folder, "behavior_lines.parquet"),
    )
    cutoff = dt.datetime(2024, 1, 1, 0, 2, 30, tzinfo=dt.timezone.utc)
    got = sorted(map(tuple, items.hot_items_changelog(spark, folder, cutoff=cutoff).collect()))
    before = [line for line in F1_LINES if int(line.rsplit(",", 1)[1]) < cutoff.timestamp()]
    after = F.col("window_end_ms") > int(cutoff.timestamp() * 1000)
    previous = top_n_per_window(f1_counts(spark, before).where(after), "item_id", 5)
    current = top_n_per_window(f1_counts(spark).where(after), "item_id", 5)
    expected = sorted(map(tuple, changelog(previous, current).collect()))
    assert got == expected and len(got) > 0


def test_sql_rankings_plan_a_window_group_limit(spark, sf0001):
    from clickrank.plans import items

    for job in (items.hot_items_sql, items.hot_items_view_sql):
        df = job(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString(), job.__name__
