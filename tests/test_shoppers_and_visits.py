"""Shopper and visit jobs: small worked examples, and the same result as their SQL statements."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickrank.plans import items, shoppers, visits
from tests.compare import assert_same_rows
from tests.rows import lines_df

DAY = 86_400
# Made up for these tests: two shoppers over three days.
LINES = [
    "1,10,1,pv,100", "1,10,1,cart,200", "1,10,1,buy,200", "1,11,1,pv,300", "1,11,1,cart,250", f"1,11,1,pv,{DAY}",
    "2,10,1,pv,50", "2,10,1,buy,60", f"2,10,1,cart,{2 * DAY}", f"2,10,1,pv,{2 * DAY + 5}", f"2,10,1,pv,{2 * DAY + 5}", "junk",
]


@pytest.fixture(scope="module")
def stored(spark):
    folder = tempfile.mkdtemp(prefix="shoppers-")
    lines_df(spark, LINES, "a.csv").write.parquet(os.path.join(folder, "behavior_lines.parquet"))
    log = [f"9.9.9.9 - - 04/03/2029:{at} +0000 GET /{i}" for i, at in enumerate(["10:05:00", "10:35:00", "11:05:01", "11:06:00"])]
    lines_df(spark, log, "a.log").write.parquet(os.path.join(folder, "access_log_lines.parquet"))
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_worked_examples(spark, stored):
    assert rows(shoppers.user_retention(spark, stored)) == [(0, 0, 2, 1.0), (0, 1, 1, 0.5), (0, 2, 1, 0.5)]
    assert rows(shoppers.item_conversion(spark, stored)) == [(10, 2, 2, 1, 0.5), (11, 1, 0, 0, 0.0)]
    assert rows(shoppers.open_carts(spark, stored)) == [(1, 11, 250_000, 2), (2, 10, 2 * DAY * 1000, 1)]
    assert rows(shoppers.next_viewed_items(spark, stored)) == [(10, 11, 1, 1)]


def test_a_pause_of_exactly_half_an_hour_continues_a_visit(spark, stored):
    found = [(r.requests, r.entry_url, r.exit_url, r.end_ms - r.start_ms) for r in visits.site_visits(spark, stored).orderBy("start_ms").collect()]
    assert found == [(2, "/0", "/1", 1_800_000), (2, "/2", "/3", 59_000)]


@pytest.mark.parametrize("odd_tables", [False, True])
@pytest.mark.parametrize(
    "job, sql",
    [
        (shoppers.user_retention, shoppers.USER_RETENTION_SQL),
        (shoppers.item_conversion, shoppers.ITEM_CONVERSION_SQL),
        (shoppers.open_carts, shoppers.OPEN_CARTS_SQL),
        (shoppers.next_viewed_items, shoppers.NEXT_VIEWED_ITEMS_SQL),
        (visits.site_visits, visits.SITE_VISITS_SQL),
    ],
)
def test_same_rows_as_sql(spark, sf0001, odd, job, sql, odd_tables):
    folder = odd if odd_tables else sf0001
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_times_at_the_end_of_the_range_leave_other_windows_alone(spark):
    folder = tempfile.mkdtemp(prefix="range-")
    far = ["1,1,1,pv,9223372036854", "1,1,1,pv,-9223372036854", "1,2,1,pv,0"]
    lines_df(spark, far, "a.csv").write.parquet(os.path.join(folder, "behavior_lines.parquet"))
    expected = rows(items.item_window_counts(spark, folder))
    assert len(expected) == 36
    assert rows(items.item_window_counts_sql(spark, folder)) == expected
    assert rows(items.hot_items_sql(spark, folder)) == rows(items.hot_items(spark, folder))
