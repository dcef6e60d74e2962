"""What purchases have in common: the way to them, and what is bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.numbers import floor_div
from clickrank.plans.items import valid_behavior_events
from clickrank.plans.sql_parts import BEHAVIOR_PARSED
from clickrank.sources.sinks import store

# In the order in which they count within one second.
STEPS = ("pv", "fav", "cart", "buy")
SECONDS_PER_HOUR = 3_600


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per way to a purchase, such as ``pv>cart>buy``, how often it was taken: (path, purchases, users).

    A path holds what a user did with an item since buying it before, each
    behaviour once, by first appearance.  For every purchase it is enough to
    know when each behaviour first appeared.  Such first times are found within
    an hour of a user and item, and the earliest taken over hours.  So one busy
    user's events are never needed all together.
    """
    events = valid_behavior_events(spark, data_dir).where(F.col("behavior").isin(*STEPS))
    steps = events.select(
        "user_id", "item_id", (F.array_position(F.array(*map(F.lit, STEPS)), F.col("behavior")) - 1).alias("step"),
        floor_div(F.unix_micros("ts"), 1_000_000).alias("ts_s"),
    ).distinct().withColumn("hour", floor_div(F.col("ts_s"), SECONDS_PER_HOUR))
    buy = len(STEPS) - 1
    rest_of_hour = "OVER (PARTITION BY user_id, item_id, hour ORDER BY ts_s, step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    first_times = [f"min(if(step = {i}, ts_s, NULL)) AS first_{i}" for i in range(buy)]
    in_hour = (
        steps.selectExpr("*", f"min(if(step = {buy}, ts_s, NULL)) {rest_of_hour} AS bought")
        .groupBy("user_id", "item_id", "hour", "bought")
        .agg(*map(F.expr, first_times))
    )
    # What no purchase of its own hour follows belongs to the first purchase of a later one.
    later = "OVER (PARTITION BY user_id, item_id ORDER BY hour RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    whole = (
        in_hour.selectExpr("*", f"min(bought) {later} AS next_bought")
        .selectExpr("user_id", "item_id", "coalesce(bought, next_bought) AS bought", *(f"first_{i}" for i in range(buy)))
        .where("bought IS NOT NULL")
        .groupBy("user_id", "item_id", "bought")
        .agg(*(F.min(f"first_{i}").alias(f"first_{i}") for i in range(buy)))
    )
    seen = F.array_compact(
        F.array(
            *(F.when(F.col(f"first_{i}").isNotNull(), F.struct(F.col(f"first_{i}").alias("at"), F.lit(i).alias("step"), F.lit(name).alias("name")))
              for i, name in enumerate(STEPS[:-1]))
        )
    )
    path = F.concat_ws(">", F.transform(F.array_sort(seen), lambda x: x["name"]), F.lit(STEPS[-1]))
    return (
        whole.groupBy(path.alias("path"), "user_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .groupBy("path")
        .agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("users"))
    )


PURCHASE_PATHS_SQL = f"""WITH {BEHAVIOR_PARSED},
steps AS (SELECT DISTINCT user_id, item_id, behavior, ts_s, list_position(['pv', 'fav', 'cart', 'buy'], behavior) AS step
          FROM behavior_valid WHERE behavior IN ('pv', 'fav', 'cart', 'buy')),
numbered AS (SELECT *, count(*) FILTER (behavior = 'buy') OVER before AS earlier_buys FROM steps
             WINDOW before AS (PARTITION BY user_id, item_id ORDER BY ts_s, step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
firsts AS (SELECT user_id, item_id, earlier_buys, behavior, min((ts_s, step)) AS first_seen FROM numbered GROUP BY ALL),
paths AS (SELECT user_id, string_agg(behavior, '>' ORDER BY first_seen) AS path FROM firsts
          GROUP BY user_id, item_id, earlier_buys HAVING bool_or(behavior = 'buy'))
SELECT path, count(*) AS purchases, count(DISTINCT user_id) AS users FROM paths GROUP BY path"""


def items_bought_together(spark: SparkSession, data_dir: str, least_users: int = 2, least_share: float = 0.001) -> DataFrame:
    """Sets of items that the same users buy: (if_items, then_item, users, confidence, lift).

    A set counts if ``least_users`` users, and ``least_share`` of all buyers,
    bought all of it.  It has one row per item in it: how many of those who
    bought the others bought this one, too, and how much more often than buyers
    in general.
    """
    bought = store(
        valid_behavior_events(spark, data_dir).where("behavior = 'buy'").select("user_id", "item_id").distinct(), "purchases"
    )
    buyers = bought.select("user_id").distinct().count()
    # least_share in millionths, so that a product like 0.001 * 3000 isn't rounded up
    least = max(least_users, -(-buyers * round(least_share * 10**6) // 10**6))
    frequent = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("of")).where(F.col("of") >= least)
    baskets = bought.join(frequent, "item_id").groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    baskets = store(baskets.where("size(items) > 1"), "baskets")
    n_baskets = max(baskets.count(), 1)
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n_baskets)).fit(baskets).freqItemsets
    sets = store(found.where("size(items) > 1").select(F.array_sort("items").alias("items"), F.col("freq").alias("users")), "item-sets")
    smaller = sets.unionByName(frequent.select(F.array("item_id").alias("items"), F.col("of").alias("users")))
    return (
        sets.select(F.explode("items").alias("then_item"), "items", "users")
        .select(F.array_remove("items", F.col("then_item")).alias("if_items"), "then_item", "users")
        .join(smaller.select(F.col("items").alias("if_items"), F.col("users").alias("if_users")), "if_items")
        .join(frequent.withColumnRenamed("item_id", "then_item"), "then_item")
        .select(
            "if_items", "then_item", "users", (F.col("users") / F.col("if_users")).alias("confidence"),
            (F.col("users") / F.col("if_users") / (F.col("of") / F.lit(buyers))).alias("lift"),
        )
    )
