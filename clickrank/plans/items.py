"""Batch jobs over behaviour lines: ingest, page views, window counts and hot-item rankings.

Every job takes the folder that holds the stored tables (``<name>.parquet``)
and returns a DataFrame; nothing is collected to the driver.  Window
defaults: one hour, sliding by five minutes; top five per window; ties by key
ascending.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.behavior import PAGE_VIEW
from clickrank.functions.windows import SlidingWindows
from clickrank.operators.ingest import behavior_events, behavior_rejects
from clickrank.operators.ranking import GROUPS_PER_RANK, net_changes, top_n_of_all, top_n_per_window
from clickrank.operators.report import leaderboard, print_leaderboard
from clickrank.operators.top_windows import top_n_window_counts
from clickrank.operators.window_counts import distinct_per_window, pane_counts, sliding_window_counts, window_sums
from clickrank.plans.sql_parts import BEHAVIOR_PARSED, ranked, sliding_counts, window_ends
from clickrank.sources.sinks import write_table
from clickrank.sources.tables import behavior_lines
from clickrank.sources.text import read_text_lines

TOP_N = 5
SIZE = "1 hour"
SLIDE = "5 minutes"

# Default cut-off of the hot-items changelog.
CHANGELOG_CUTOFF = datetime(2029, 3, 8, 12, 0, 0, tzinfo=timezone.utc)


def is_page_view():
    return F.col("behavior") == PAGE_VIEW


def valid_behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour events of every valid line, invalid lines skipped (the drop mode).

    Rows (source_file, line_no, user_id, item_id, category_id, behavior, ts).
    """
    return behavior_events(behavior_lines(spark, data_dir), on_error="drop")


# ---------------------------------------------------------------- ingest


def behavior_ingest(
    spark: SparkSession, data_dir: str, output_path: str | None = None, on_error: str = "fail"
) -> DataFrame:
    """Typed behaviour events of the stored behaviour lines, written to ``output_path`` if given.

    By default the job fails on the first invalid line; ``on_error="drop"``
    skips invalid lines instead (see ``behavior_rejects_table`` for them).
    """
    events = behavior_events(behavior_lines(spark, data_dir), on_error=on_error)
    if output_path:
        write_table(events, output_path)
    return events


def ingest_behavior_files(
    spark: SparkSession, path: str, output_path: str | None = None, on_error: str = "fail"
) -> DataFrame:
    """Typed behaviour events read straight from raw behaviour text files at ``path``.

    Lines keep their file and line number; see ``clickrank.sources.text``.
    """
    events = behavior_events(read_text_lines(spark, path), on_error=on_error)
    if output_path:
        write_table(events, output_path)
    return events


VALID_BEHAVIOR_EVENTS_SQL = f"""WITH {BEHAVIOR_PARSED}
SELECT source_file, line_no, user_id, item_id, category_id, behavior, make_timestamptz(ts_s * 1000000) AS ts
FROM behavior_valid"""


def behavior_rejects_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Invalid behaviour lines with source_file, line_no, value and a reason.

    ``output_path`` also writes them as a quarantine table.
    """
    rejects = behavior_rejects(behavior_lines(spark, data_dir))
    if output_path:
        write_table(rejects, output_path)
    return rejects


BEHAVIOR_REJECTS_TABLE_SQL = f"""WITH {BEHAVIOR_PARSED}
SELECT source_file, line_no, value, reason FROM behavior_checked WHERE reason IS NOT NULL"""


def page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour events whose behaviour is exactly ``pv``."""
    return valid_behavior_events(spark, data_dir).where(is_page_view()).select(
        "source_file", "line_no", "user_id", "item_id", "category_id", "ts"
    )


PAGE_VIEW_EVENTS_SQL = f"""WITH {BEHAVIOR_PARSED}
SELECT source_file, line_no, user_id, item_id, category_id, make_timestamptz(ts_s * 1000000) AS ts
FROM behavior_valid WHERE behavior = 'pv'"""


# ---------------------------------------------------------------- window counts


def item_window_counts(spark: SparkSession, data_dir: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Page views per item and sliding window: (window_end_ms, item_id, cnt)."""
    return sliding_window_counts(
        valid_behavior_events(spark, data_dir), "item_id", size=size, slide=slide, where=is_page_view()
    ).select("window_end_ms", "item_id", "cnt")


ITEM_WINDOW_COUNTS_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv')
{sliding_counts("pv", "item_id")}"""


def category_window_counts(spark: SparkSession, data_dir: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Page views per category and sliding window, each line under its own category."""
    return sliding_window_counts(
        valid_behavior_events(spark, data_dir), "category_id", size=size, slide=slide, where=is_page_view()
    ).select("window_end_ms", "category_id", "cnt")


CATEGORY_WINDOW_COUNTS_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv')
{sliding_counts("pv", "category_id")}"""


# The per-item sliding-window counts as one Spark SQL statement over a named view.
# Page views are counted per pane first and the pane counts dealt out by item.  A pane's
# count joins its item's total at the first window that holds the pane and leaves it behind
# the last one, so a running total gives the count of every window.
ITEM_WINDOW_COUNTS_STATEMENT = """
SELECT explode(sequence(from_ms, next_ms - {slide_ms}, {slide_ms})) AS window_end_ms, item_id, cnt
FROM (
  SELECT item_id, from_ms, lead(from_ms) OVER (PARTITION BY item_id ORDER BY from_ms) AS next_ms,
         CAST(sum(change) OVER (PARTITION BY item_id ORDER BY from_ms ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cnt
  FROM (
    SELECT item_id, inline(array(
      struct(pane_end + pmod({size_ms} - pane_end, {slide_ms}) AS from_ms, pane_cnt AS change),
      struct(pane_end + {size_ms} + pmod(-pane_end, {slide_ms}) AS from_ms, -pane_cnt AS change)
    ))
    FROM (
      SELECT /*+ REPARTITION(item_id) */ item_id, (pane + 1) * {pane_ms} AS pane_end, count(*) AS pane_cnt
      FROM (
        SELECT item_id, unix_micros(ts) div {pane_us} - if(unix_micros(ts) % {pane_us} < 0, 1, 0) AS pane
        FROM {view}
        WHERE behavior = 'pv'
      )
      GROUP BY item_id, pane
    )
  )
)
WHERE next_ms > from_ms AND cnt > 0
"""


def item_window_counts_statement(view: str, size=SIZE, slide=SLIDE) -> str:
    geometry = SlidingWindows.of(size, slide)
    pane_ms, slide_ms, size_ms = (f"{us // 1000}L" for us in (geometry.pane_us, geometry.slide_us, geometry.size_us))
    return ITEM_WINDOW_COUNTS_STATEMENT.format(
        view=view, pane_us=geometry.pane_us, pane_ms=pane_ms, slide_ms=slide_ms, size_ms=size_ms
    )


def item_window_counts_sql(
    spark: SparkSession, data_dir: str, view: str = "behavior_events", size=SIZE, slide=SLIDE
) -> DataFrame:
    """The per-item window counts asked in SQL over the typed events registered as ``view``."""
    valid_behavior_events(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(item_window_counts_statement(view, size, slide))


# ---------------------------------------------------------------- rankings


def hot_items(
    spark: SparkSession, data_dir: str, n: int = TOP_N, size=SIZE, slide=SLIDE, prune_tail: bool = False,
) -> DataFrame:
    """Every slide, the ``n`` items with the most page views in the preceding window.

    Rows (window_end_ms, item_id, cnt, row_num).  ``prune_tail`` ranks with
    the bound-pruned plan of ``clickrank.operators.top_windows``, which avoids
    spreading a long tail of rarely viewed items to every window; it gives the
    same rows and pays off when the tail is large, not on small inputs.
    """
    if prune_tail:
        return top_n_window_counts(
            valid_behavior_events(spark, data_dir), "item_id", n, size=size, slide=slide, where=is_page_view()
        )
    return top_n_of_all(item_window_counts(spark, data_dir, size, slide), "item_id", n)


HOT_ITEMS_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "item_id")})
SELECT window_end_ms, item_id, cnt, row_num FROM ({ranked("counts", "item_id")})"""


# Ranking of window counts, a registered view or a subquery, by a row-number query.
# Items are hashed into groups; the n-th largest of the groups' best counts belongs to n
# different items, so rows below it needn't be sorted.
RANK_COUNTS_STATEMENT = """
WITH counts AS (SELECT window_end_ms, item_id, cnt FROM {view}),
floors AS (
  SELECT window_end_ms AS floor_of, get(sort_array(collect_list(best), false), {n} - 1) AS lowest
  FROM (
    SELECT window_end_ms, max(cnt) AS best FROM counts
    GROUP BY window_end_ms, pmod(xxhash64(item_id), {groups})
  )
  GROUP BY window_end_ms
)
SELECT window_end_ms, item_id, cnt, CAST(row_num AS BIGINT) AS row_num
FROM (
  SELECT /*+ BROADCAST(f) */ window_end_ms, item_id, cnt,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
  FROM counts LEFT JOIN (SELECT * FROM floors WHERE lowest > 1) f ON window_end_ms = floor_of
  WHERE lowest IS NULL OR cnt >= lowest
)
WHERE row_num <= {n}
"""


def rank_counts_statement(view: str, n: int) -> str:
    return RANK_COUNTS_STATEMENT.format(view=view, n=int(n), groups=GROUPS_PER_RANK * int(n))


def hot_items_view_sql(
    spark: SparkSession, data_dir: str, view: str = "item_window_counts", n: int = TOP_N
) -> DataFrame:
    """Hot items: counts made as a DataFrame, registered as ``view``, ranked in SQL."""
    item_window_counts(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(rank_counts_statement(view, n))


def hot_items_sql(
    spark: SparkSession, data_dir: str, view: str = "behavior_events", n: int = TOP_N,
    size=SIZE, slide=SLIDE,
) -> DataFrame:
    """Hot items answered by one SQL statement over the typed events registered as ``view``."""
    valid_behavior_events(spark, data_dir).createOrReplaceTempView(view)
    counts = f"({item_window_counts_statement(view, size, slide)})"
    return spark.sql(rank_counts_statement(counts, n))


def hot_items_report(
    spark: SparkSession, data_dir: str, n: int = TOP_N, output_path: str | None = None,
    print_blocks: bool = False,
) -> DataFrame:
    """One leaderboard text block per window, in window order: (window_end_ms, report).

    ``output_path`` also writes the blocks as a table; ``print_blocks`` prints
    them in window order.
    """
    report = leaderboard(hot_items(spark, data_dir, n), "item_id").orderBy("window_end_ms")
    if output_path:
        write_table(report, output_path)
    if print_blocks:
        print_leaderboard(report)
    return report


HOT_ITEMS_REPORT_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "item_id")}),
top AS ({ranked("counts", "item_id")})
SELECT window_end_ms,
  '===================窗口结束时间'
  || printf('%04d-%02d-%02d %02d:%02d:%02d.%d',
            year(epoch_ms(window_end_ms)), month(epoch_ms(window_end_ms)), day(epoch_ms(window_end_ms)),
            hour(epoch_ms(window_end_ms)), minute(epoch_ms(window_end_ms)),
            second(epoch_ms(window_end_ms)), (window_end_ms % 1000) // 100)
  || chr(10)
  || string_agg('No' || row_num || ':商品ID = ' || item_id || '热门度' || cnt || chr(10), '' ORDER BY row_num)
  || '=====================' || chr(10) || chr(10) AS report
FROM top GROUP BY window_end_ms"""


def hot_items_changelog(
    spark: SparkSession, data_dir: str, cutoff: datetime = CHANGELOG_CUTOFF, n: int = TOP_N,
    size=SIZE, slide=SLIDE,
) -> DataFrame:
    """Changes (is_add, window_end_ms, item_id, cnt, row_num) from the ranking of page views
    before ``cutoff`` to the ranking of all page views.

    One pass over the input: page views are counted per pane, item and side
    of the cut-off, and running totals give every (window, item) both its full
    count and its count before the cut-off.  Both rankings then run as one ranking partitioned by side and
    window, and one aggregation nets them.  Windows ending at or before the
    cut-off are equal in both rankings, so only later windows are ranked.
    """
    geometry = SlidingWindows.of(size, slide)
    cutoff_ms = int(cutoff.timestamp() * 1000)
    events = valid_behavior_events(spark, data_dir).withColumn(
        "before", F.col("ts") < F.timestamp_millis(F.lit(cutoff_ms))
    )
    panes = pane_counts(events, ["item_id", "before"], geometry, where=is_page_view())
    panes = panes.where(geometry.last_end_ms(F.col("pane")) > cutoff_ms).withColumn(
        "before_cnt", F.when(F.col("before"), F.col("pane_cnt")).otherwise(0)
    )
    both = window_sums(panes, "item_id", geometry, {"cnt_all": "pane_cnt", "cnt_before": "before_cnt"}).where(
        F.col("window_end_ms") > cutoff_ms
    )
    # Each (window, item) once per side: -1 counts before the cut-off, +1 all counts.
    sides = both.select(
        "window_end_ms", "item_id",
        F.inline(F.array(
            F.struct(F.lit(-1).alias("side"), F.col("cnt_before").alias("cnt")),
            F.struct(F.lit(1).alias("side"), F.col("cnt_all").alias("cnt")),
        )),
    ).where(F.col("cnt") > 0)
    ranked = top_n_of_all(sides, "item_id", n, partition_by=["side", "window_end_ms"])
    return net_changes(ranked.select("window_end_ms", "item_id", "cnt", "row_num", "side"))


HOT_ITEMS_CHANGELOG_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
pv_before AS (SELECT * FROM pv WHERE ts_s < epoch(TIMESTAMPTZ '2029-03-08 12:00:00+00')),
counts AS ({sliding_counts("pv", "item_id")}),
counts_before AS ({sliding_counts("pv_before", "item_id")}),
cur AS (SELECT window_end_ms, item_id, cnt, row_num FROM ({ranked("counts", "item_id")})),
prev AS (SELECT window_end_ms, item_id, cnt, row_num FROM ({ranked("counts_before", "item_id")}))
SELECT false AS is_add, * FROM (SELECT * FROM prev EXCEPT ALL SELECT * FROM cur)
UNION ALL
SELECT true AS is_add, * FROM (SELECT * FROM cur EXCEPT ALL SELECT * FROM prev)"""


def hot_categories(spark: SparkSession, data_dir: str, n: int = TOP_N, prune_tail: bool = False) -> DataFrame:
    """Every slide, the ``n`` categories with the most page views in the preceding window.

    ``prune_tail`` as for ``hot_items``.
    """
    if prune_tail:
        return top_n_window_counts(
            valid_behavior_events(spark, data_dir), "category_id", n, where=is_page_view()
        )
    return top_n_of_all(category_window_counts(spark, data_dir), "category_id", n)


HOT_CATEGORIES_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "category_id")})
SELECT window_end_ms, category_id, cnt, row_num FROM ({ranked("counts", "category_id")})"""


def hot_items_per_category(
    spark: SparkSession, data_dir: str, n: int = TOP_N, prune_tail: bool = False
) -> DataFrame:
    """Every slide, the ``n`` most viewed items of each category (by each line's own category).

    ``prune_tail`` as for ``hot_items``, with the category as the group.
    """
    if prune_tail:
        return top_n_window_counts(
            valid_behavior_events(spark, data_dir), "item_id", n, groups="category_id", where=is_page_view()
        )
    counts = sliding_window_counts(
        valid_behavior_events(spark, data_dir), ["category_id", "item_id"], size=SIZE, slide=SLIDE,
        where=is_page_view(),
    )
    ranked_rows = top_n_per_window(counts, "item_id", n, partition_by=["window_end_ms", "category_id"])
    return ranked_rows.select("window_end_ms", "category_id", "item_id", "cnt", "row_num")


HOT_ITEMS_PER_CATEGORY_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "category_id, item_id")})
SELECT window_end_ms, category_id, item_id, cnt, row_num
FROM ({ranked("counts", "item_id", partition="window_end_ms, category_id")})"""


def hot_items_by_behavior(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Every slide, the ``n`` items with the most events of each exact behaviour text."""
    counts = sliding_window_counts(valid_behavior_events(spark, data_dir), ["behavior", "item_id"])
    ranked_rows = top_n_of_all(counts, "item_id", n, partition_by=["behavior", "window_end_ms"])
    return ranked_rows.select("behavior", "window_end_ms", "item_id", "cnt", "row_num")


HOT_ITEMS_BY_BEHAVIOR_SQL = f"""WITH {BEHAVIOR_PARSED},
counts AS ({sliding_counts("behavior_valid", "behavior, item_id")})
SELECT behavior, window_end_ms, item_id, cnt, row_num
FROM ({ranked("counts", "item_id", partition="behavior, window_end_ms")})"""


def hot_items_day_window(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Every hour, the ``n`` items with the most page views in the preceding day."""
    return hot_items(spark, data_dir, n, size="1 day", slide="1 hour")


HOT_ITEMS_DAY_WINDOW_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "item_id", slide_s=3600, windows=24)})
SELECT window_end_ms, item_id, cnt, row_num FROM ({ranked("counts", "item_id")})"""


# ---------------------------------------------------------------- traffic per hour


def page_views_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour of event time (PV): (window_end_ms, cnt), hours aligned to the epoch."""
    return sliding_window_counts(
        valid_behavior_events(spark, data_dir), [], size="1 hour", slide="1 hour", where=is_page_view()
    )


PAGE_VIEWS_PER_HOUR_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv')
SELECT {window_ends("ts_s", 3600)} AS window_end_ms, count(*) AS cnt
FROM pv CROSS JOIN range(1, 2) AS r(i) GROUP BY ALL"""


def unique_visitors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a page view per hour of event time (UV): (window_end_ms, uv)."""
    return distinct_per_window(
        valid_behavior_events(spark, data_dir), "user_id", size="1 hour", slide="1 hour",
        where=is_page_view(), name="uv",
    )


UNIQUE_VISITORS_PER_HOUR_SQL = f"""WITH {BEHAVIOR_PARSED},
pv AS (SELECT * FROM behavior_valid WHERE behavior = 'pv')
SELECT {window_ends("ts_s", 3600)} AS window_end_ms, count(DISTINCT user_id) AS uv
FROM pv CROSS JOIN range(1, 2) AS r(i) GROUP BY ALL"""
