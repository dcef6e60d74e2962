"""What shoppers do over time: return visits, the way to a purchase, open carts, next views.

All jobs read the stored behaviour lines, skip invalid ones, and return a
DataFrame.  Steps that need a shopper's events in order work on an hour of them
at a time, so a single busy account doesn't end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.numbers import floor_div
from clickrank.plans.items import valid_behavior_events
from clickrank.plans.sql_parts import BEHAVIOR_PARSED

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _with_seconds(events: DataFrame) -> DataFrame:
    return events.withColumn("ts_s", floor_div(F.unix_micros("ts"), 1_000_000))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first activity, how many users came back on each later day.

    Rows (cohort_ms, days_later, users, share); ``share`` is relative to the cohort's size.
    """
    active = _with_seconds(valid_behavior_events(spark, data_dir)).select(
        "user_id", floor_div(F.col("ts_s"), SECONDS_PER_DAY).alias("day")
    ).distinct()
    return (
        active.selectExpr("day", "min(day) OVER (PARTITION BY user_id) AS cohort")
        .groupBy("cohort", "day")
        .agg(F.count(F.lit(1)).alias("users"))
        .selectExpr(
            f"cohort * {SECONDS_PER_DAY}000 AS cohort_ms",
            "day - cohort AS days_later",
            "users",
            "users / max(if(day = cohort, users, 0)) OVER (PARTITION BY cohort) AS share",
        )
    )


USER_RETENTION_SQL = f"""WITH {BEHAVIOR_PARSED},
active AS (SELECT DISTINCT user_id, CAST(floor(ts_s / 86400.0) AS BIGINT) AS day FROM behavior_valid),
cohorts AS (SELECT user_id, min(day) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT cohort * 86400000 AS cohort_ms, day - cohort AS days_later, count(*) AS users, count(*) / any_value(size) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, day"""


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each second in which a user did something with an item, once."""
    events = _with_seconds(valid_behavior_events(spark, data_dir))
    return events.where(F.col("behavior").isin("pv", "cart", "buy")).select("user_id", "item_id", "behavior", "ts_s").distinct()


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewed item, how many viewers then put it in the cart, and then bought it.

    Rows (item_id, viewers, carters, buyers, buy_rate).  The steps may be any time apart.
    """
    pair = "OVER (PARTITION BY user_id, item_id)"
    events = _with_seconds(valid_behavior_events(spark, data_dir)).where(F.col("behavior").isin("pv", "cart", "buy"))
    # Of views only the first matters and of purchases only the last, so the rest needn't be shuffled.
    steps = events.groupBy("user_id", "item_id", "behavior", F.expr("if(behavior = 'cart', ts_s, NULL)").alias("carted_s")).agg(
        F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s")
    )
    return (
        steps.selectExpr(
            "*", f"min(if(behavior = 'pv', first_s, NULL)) {pair} AS first_view", f"max(if(behavior = 'buy', last_s, NULL)) {pair} AS last_buy"
        )
        .where("first_view IS NOT NULL")
        .groupBy("user_id", "item_id")
        .agg(
            F.expr("max(behavior = 'cart' AND carted_s >= first_view)").cast("bigint").alias("carted"),
            F.expr("max(behavior = 'cart' AND carted_s >= first_view AND coalesce(carted_s <= last_buy, false))").cast("bigint").alias("bought"),
        )
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("viewers"), F.sum("carted").alias("carters"), F.sum("bought").alias("buyers"))
        .withColumn("buy_rate", F.col("buyers") / F.col("viewers"))
    )


ITEM_CONVERSION_SQL = f"""WITH {BEHAVIOR_PARSED},
viewers AS (SELECT user_id, item_id, min(ts_s) AS t FROM behavior_valid WHERE behavior = 'pv' GROUP BY ALL),
carters AS (SELECT user_id, item_id, min(c.ts_s) AS t FROM viewers JOIN behavior_valid c USING (user_id, item_id)
            WHERE c.behavior = 'cart' AND c.ts_s >= t GROUP BY ALL),
buyers AS (SELECT DISTINCT user_id, item_id FROM carters JOIN behavior_valid b USING (user_id, item_id)
           WHERE b.behavior = 'buy' AND b.ts_s >= t)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers,
       count(b.user_id) / count(*) AS buy_rate
FROM viewers v LEFT JOIN carters c USING (user_id, item_id) LEFT JOIN buyers b USING (user_id, item_id) GROUP BY v.item_id"""


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in a cart that their user hasn't bought since: (user_id, item_id, carted_at_ms, views_since).

    ``views_since`` counts the seconds in which the user looked at the item again.
    """
    pair = "OVER (PARTITION BY user_id, item_id)"
    return (
        _steps(spark, data_dir)
        .selectExpr(
            "*", f"max(if(behavior = 'cart', ts_s, NULL)) {pair} AS carted", f"max(if(behavior = 'buy', ts_s, NULL)) {pair} AS bought"
        )
        .where("carted IS NOT NULL AND (bought IS NULL OR bought < carted)")
        .groupBy("user_id", "item_id", "carted")
        .agg(F.expr("count_if(behavior = 'pv' AND ts_s > carted)").alias("views_since"))
        .selectExpr("user_id", "item_id", "carted * 1000 AS carted_at_ms", "views_since")
    )


OPEN_CARTS_SQL = f"""WITH {BEHAVIOR_PARSED},
carts AS (SELECT user_id, item_id, max(ts_s) AS t FROM behavior_valid WHERE behavior = 'cart' GROUP BY ALL)
SELECT c.user_id, c.item_id, c.t * 1000 AS carted_at_ms,
  (SELECT count(DISTINCT v.ts_s) FROM behavior_valid v
   WHERE v.behavior = 'pv' AND v.user_id = c.user_id AND v.item_id = c.item_id AND v.ts_s > c.t) AS views_since
FROM carts c WHERE NOT EXISTS (SELECT 1 FROM behavior_valid b
  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts_s >= c.t)"""


def next_viewed_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per item, the ``n`` other items most often viewed right after it: (item_id, next_item_id, cnt, row_num).

    Views are paired within each hour of a user; an hour's last view is then
    paired with the first of the user's next hour that has one.
    """
    views = _with_seconds(valid_behavior_events(spark, data_dir).where("behavior = 'pv'")).select(
        "user_id", "item_id", "ts_s", "source_file", "line_no", floor_div(F.col("ts_s"), SECONDS_PER_HOUR).alias("hour")
    )
    within = views.selectExpr(
        "item_id", "lead(item_id) OVER (PARTITION BY user_id, hour ORDER BY ts_s, source_file, line_no) AS next_item_id"
    )
    place = F.struct("ts_s", "source_file", "line_no", "item_id")
    between = (
        views.groupBy("user_id", "hour")
        .agg(F.min(place)["item_id"].alias("first_item"), F.max(place)["item_id"].alias("item_id"))
        .selectExpr("item_id", "lead(first_item) OVER (PARTITION BY user_id ORDER BY hour) AS next_item_id")
    )
    return (
        within.unionByName(between)
        .where("item_id != next_item_id")
        .groupBy("item_id", "next_item_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .selectExpr("*", "CAST(row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS BIGINT) AS row_num")
        .where(F.col("row_num") <= n)
    )


NEXT_VIEWED_ITEMS_SQL = f"""WITH {BEHAVIOR_PARSED},
pairs AS (SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts_s, source_file, line_no) AS next_item_id
          FROM behavior_valid WHERE behavior = 'pv'),
counts AS (SELECT item_id, next_item_id, count(*) AS cnt FROM pairs WHERE item_id <> next_item_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS row_num FROM counts QUALIFY row_num <= 5"""
