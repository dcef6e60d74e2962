"""Traffic, purchase and search jobs: worked examples, plain loops, and the same result as their SQL statements."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clickrank.plans import purchases, searches, traffic
from tests.compare import assert_same_rows, duckdb_rows
from tests.rows import lines_df

HOUR = 3_600


def stored(spark, lines, name="behavior_lines"):
    folder = tempfile.mkdtemp(prefix="jobs-")
    lines_df(spark, lines, "a.csv").repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("odd_tables", [False, True])
@pytest.mark.parametrize(
    "job, sql",
    [
        (traffic.traffic_subtotals, traffic.TRAFFIC_SUBTOTALS_SQL),
        (traffic.trending_items, traffic.TRENDING_ITEMS_SQL),
        (purchases.purchase_paths, purchases.PURCHASE_PATHS_SQL),
        (searches.search_success, searches.SEARCH_SUCCESS_SQL),
    ],
)
def test_same_rows_as_sql(spark, sf0001, odd, job, sql, odd_tables):
    folder = odd if odd_tables else sf0001
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_growth_counts_quiet_hours(spark):
    # Made up: item 1 has 24 views in one hour of the day before, item 2 none, item 3 just over a day ago.
    lines = [f"{i},1,1,pv,{5 * HOUR + i}" for i in range(24)] + [f"1,1,1,pv,{24 * HOUR + i}" for i in range(6)]
    lines += [f"1,2,1,pv,{24 * HOUR + i}" for i in range(3)] + ["1,3,1,pv,10", f"1,3,1,pv,{25 * HOUR}"]
    found = rows(traffic.trending_items(spark, stored(spark, lines)))
    assert (25 * HOUR * 1000, 1, 6, 24, 3.0, 1) in found and (25 * HOUR * 1000, 2, 3, 0, 3.0, 2) in found
    assert (26 * HOUR * 1000, 3, 1, 0, 1.0, 1) in found


def test_visitors_of_a_week_are_close_and_counted_once(spark):
    draw = random.Random(4)
    lines = [f"{int(draw.random() ** 2 * 9_000)},{draw.randrange(2)},1,pv,{draw.randrange(12 * 24 * HOUR)}" for _ in range(60_000)]
    lines += [f"1,{item},1,pv,{day * 24 * HOUR}" for item in (7, 8) for day in (0, 2, 2, 9)]
    folder = stored(spark, lines)
    _, exact = duckdb_rows(traffic.ITEM_VISITORS_ROLLING_SQL, folder)
    found = {row[:2]: row[2:] for row in traffic.item_visitors_rolling(spark, folder).collect()}
    assert len(found) == len(exact) and found[7, 9 * 24 * HOUR * 1000] == (1, 1)
    for item, day, *visitors in exact:
        for estimate, number in zip(found[item, day], visitors):
            assert abs(estimate - number) <= max(1, 0.05 * number)


def test_purchase_paths_equal_a_loop_per_user(spark):
    draw, names = random.Random(6), ["pv", "fav", "cart", "buy"]
    events = [(draw.randrange(3), draw.randrange(3), draw.choice(names), draw.randrange(0, 9 * HOUR, 300)) for _ in range(500)]
    folder = stored(spark, [f"{u},{i},1,{b},{t}" for u, i, b, t in events])
    paths, users = Counter(), defaultdict(set)
    for user, item in {e[:2] for e in events}:
        path = []
        for _, step in sorted({(t, names.index(b)) for u, i, b, t in events if (u, i) == (user, item)}):
            path += [names[step]] if names[step] not in path else []
            if names[step] == "buy":
                paths[">".join(path)] += 1
                users[">".join(path)].add(user)
                path = []
    assert rows(purchases.purchase_paths(spark, folder)) == sorted((p, n, len(users[p])) for p, n in paths.items())


def test_items_bought_together_equal_brute_force(spark):
    draw = random.Random(2)
    baskets = [{int(draw.random() ** 2 * 9) for _ in range(draw.randrange(1, 6))} for _ in range(60)]
    folder = stored(spark, [f"{u},{i},1,buy,{u}" for u, basket in enumerate(baskets) for i in [*basket, *basket]] + ["77,1,1,pv,5"])

    def holding(items):
        return sum(set(items) <= basket for basket in baskets)

    expected = []
    for size in range(2, 6):
        for items in combinations(range(9), size):
            if holding(items) >= 2:
                for item in items:
                    others = [i for i in items if i != item]
                    confidence = holding(items) / holding(others)
                    expected.append((others, item, holding(items), confidence, confidence / (holding([item]) / len(baskets))))
    found = rows(purchases.items_bought_together(spark, folder))
    assert [row[:3] for row in found] == [row[:3] for row in sorted(expected, key=str)]
    assert [x for row in found for x in row[3:]] == pytest.approx([x for row in sorted(expected, key=str) for x in row[3:]])
    assert purchases.items_bought_together(spark, stored(spark, ["1,1,1,pv,1"])).count() == 0


def test_searches_and_what_they_lead_to(spark):
    # Made-up requests of one visitor; the last search is just over half an hour before the item page.
    urls = [
        ("10:00:00", "/search?page=2&q=Red+Sh%C3%B6es#top"), ("10:59:59", "/search?q=red%20sh%c3%b6es"), ("11:29:59", "/item/1"),
        ("12:00:00", "/search?q=lamp"), ("12:01:00", "/search?q=%ff"), ("12:01:30", "/search?q=+"), ("12:01:40", "/about"), ("12:02:00", "/item/2"),
        ("13:00:00", "/search?q=lamp"), ("13:30:01", "/item/3"), ("14:00:00", "/search?x=1"), ("14:00:01", "/search?q=50%"),
    ]
    folder = stored(spark, [f"9.9.9.9 - - 04/03/2029:{at} +0000 GET {url}" for at, url in urls], "access_log_lines")
    assert rows(searches.search_success(spark, folder)) == [("lamp", 2, 1, 0.5), ("red shöes", 2, 1, 0.5)]
