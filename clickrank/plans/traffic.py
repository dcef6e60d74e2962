"""How much is going on in the shop: subtotals, rising items, and visitors over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.numbers import floor_div
from clickrank.plans.items import is_page_view, valid_behavior_events
from clickrank.plans.sql_parts import BEHAVIOR_PARSED
from clickrank.sources.sinks import store

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _period(seconds: int) -> Column:
    """The number of the event's hour or day, counted from 1970."""
    return floor_div(F.unix_micros("ts"), seconds * 1_000_000)


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users by category, behaviour and day, with all subtotals and the total.

    Rows (category_id, behavior, day_ms, events, users); null stands for all
    values.  Events are counted per user first.  Only those counts are copied
    for each of the eight groupings, and a user then counts once per group.
    """
    per_user = (
        valid_behavior_events(spark, data_dir)
        .groupBy("user_id", "category_id", "behavior", (_period(SECONDS_PER_DAY) * SECONDS_PER_DAY * 1000).alias("day_ms"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return spark.sql(
        """SELECT category_id, behavior, day_ms, sum(events) AS events, count(*) AS users
        FROM (SELECT user_id, category_id, behavior, day_ms, grouping_id() AS kind, sum(events) AS events
              FROM {per_user} GROUP BY user_id, CUBE (category_id, behavior, day_ms))
        GROUP BY kind, category_id, behavior, day_ms""",
        per_user=per_user,
    )


TRAFFIC_SUBTOTALS_SQL = f"""WITH {BEHAVIOR_PARSED},
days AS (SELECT *, CAST(floor(ts_s / 86400.0) AS BIGINT) * 86400000 AS day_ms FROM behavior_valid)
SELECT category_id, behavior, day_ms, count(*) AS events, count(DISTINCT user_id) AS users
FROM days GROUP BY CUBE (category_id, behavior, day_ms)"""


def _digits(numerator: str, denominator: str) -> str:
    """SQL for a fraction as whole part and 27 decimal digits in four numbers, which sort like the fraction itself.

    Different fractions differ within these digits while denominators stay under nine billion.
    """
    parts = []
    for _ in range(4):
        parts.append(f"({numerator}) div ({denominator})")
        numerator = f"({numerator}) % ({denominator}) * 1000000000"
    return f"array({', '.join(parts)})"


def trending_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per hour, the ``n`` items viewed most compared with their own day before.

    Rows (window_end_ms, item_id, cnt, past_cnt, growth, row_num).  ``growth``
    is the hour's views over 1 plus the mean of the 24 hours before, in which
    hours without views count as 0.
    """
    hourly = (
        valid_behavior_events(spark, data_dir)
        .where(is_page_view())
        .groupBy("item_id", _period(SECONDS_PER_HOUR).alias("hour"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    past = "sum(cnt) OVER (PARTITION BY item_id ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)"
    # views / (1 + past / 24), as a fraction of whole numbers
    exact = _digits("cnt * 24", "past_cnt + 24")
    return (
        hourly.selectExpr("*", f"coalesce({past}, 0) AS past_cnt")
        .selectExpr("*", f"{exact} AS exact")
        .selectExpr("*", "CAST(row_number() OVER (PARTITION BY hour ORDER BY exact DESC, item_id) AS BIGINT) AS row_num")
        .where(F.col("row_num") <= n)
        .selectExpr(
            f"(hour + 1) * {SECONDS_PER_HOUR}000 AS window_end_ms", "item_id", "cnt", "past_cnt",
            "cnt / (1 + past_cnt / 24) AS growth", "row_num",
        )
    )


TRENDING_ITEMS_SQL = f"""WITH {BEHAVIOR_PARSED},
hourly AS (SELECT item_id, CAST(floor(ts_s / 3600.0) AS BIGINT) AS hour, count(*) AS cnt
           FROM behavior_valid WHERE behavior = 'pv' GROUP BY ALL),
past AS (SELECT h.item_id, h.hour, h.cnt, CAST(coalesce(sum(p.cnt), 0) AS BIGINT) AS past_cnt
         FROM hourly h LEFT JOIN hourly p ON p.item_id = h.item_id AND p.hour BETWEEN h.hour - 24 AND h.hour - 1 GROUP BY ALL)
SELECT (hour + 1) * 3600000 AS window_end_ms, item_id, cnt, past_cnt, cnt / (1 + past_cnt / 24) AS growth,
  row_number() OVER (PARTITION BY hour ORDER BY cnt::HUGEINT * 24 * 1000000000000000000 // (24 + past_cnt) DESC, item_id) AS row_num
FROM past QUALIFY row_num <= 5"""


# Sketches of 2^14 registers: 0.8% standard error for busy items, exact for few visitors.
SKETCH_BITS = 14


def daily_visitors(events: DataFrame) -> DataFrame:
    """One small summary of an item's visitors for every day on which it was viewed: (item_id, day, visitors).

    ``visitors`` is a HyperLogLog sketch of at most 16 KB.  Summaries of any days
    can be united without counting anyone twice, so events needn't be read again.
    """
    return (
        events.where(is_page_view())
        .groupBy("item_id", _period(SECONDS_PER_DAY).alias("day"))
        .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("visitors"))
    )


def rolling_visitors(summaries: DataFrame, days: int) -> DataFrame:
    """Per stored summary, estimated visitors on its day and in the ``days`` days that end with it.

    Rows (item_id, day_ms, visitors_1d, visitors_<days>d).
    """
    period = f"OVER (PARTITION BY item_id ORDER BY day RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    return summaries.selectExpr(
        "item_id", f"day * {SECONDS_PER_DAY}000 AS day_ms", "hll_sketch_estimate(visitors) AS visitors_1d",
        f"hll_sketch_estimate(hll_union_agg(visitors) {period}) AS visitors_{days}d",
    )


def item_visitors_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of each item per day and in the week up to it, from stored daily summaries."""
    return rolling_visitors(store(daily_visitors(valid_behavior_events(spark, data_dir)), "daily-visitors"), 7)


# Exact numbers, which the estimates may miss by a few percent.
ITEM_VISITORS_ROLLING_SQL = f"""WITH {BEHAVIOR_PARSED},
visitors AS (SELECT DISTINCT item_id, user_id, CAST(floor(ts_s / 86400.0) AS BIGINT) AS day FROM behavior_valid WHERE behavior = 'pv'),
daily AS (SELECT item_id, day, count(*) AS visitors_1d FROM visitors GROUP BY ALL)
SELECT d.item_id, d.day * 86400000 AS day_ms, visitors_1d, count(DISTINCT v.user_id) AS visitors_7d
FROM daily d JOIN visitors v ON v.item_id = d.item_id AND v.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
