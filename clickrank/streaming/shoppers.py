"""What shoppers do over hours, from the behaviour topic as a stream: abandoned carts and credited purchases.

Both jobs wait for messages up to three hours behind the latest event time, and
skip events whose time can't be true.  Everything that can no longer matter is
dropped from their state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank.operators.ingest import timely_topic_events
from clickrank.plans.sql_parts import behavior_parsed
from clickrank.streaming.windowed import write_append

# A row as old as the watermark counts as late, so a second more is waited for than is promised.
DELAY = "10801 seconds"
REMIND_AFTER_S = 3_600
CREDIT_WITHIN = "1 day"


def abandoned(carts: Iterable[int], buys: Iterable[int], complete_s: int) -> list[int]:
    """Seconds of ``carts`` followed by neither a purchase nor another cart within an hour.

    Only those whose hour has passed if everything up to ``complete_s`` is known.
    This is the rule of ``cart_reminders_stream`` for the carts and purchases of one
    item by one shopper.
    """
    carts, buys = set(carts), set(buys)
    due = sorted(t for t in carts if t + REMIND_AFTER_S <= complete_s)
    return [
        t for t in due
        if not any(t <= b <= t + REMIND_AFTER_S for b in buys) and not any(t < c <= t + REMIND_AFTER_S for c in carts)
    ]


def cart_reminders_stream(
    records: DataFrame, output: str, checkpoint: str, *, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Append (user_id, item_id, carted_at_ms, remind_at_ms) for every cart left alone for an hour, once.

    A purchase of the item, or putting it in the cart again, within the hour
    settles a cart.  Repeated messages change nothing.
    """
    events = timely_topic_events(records).where(F.col("behavior").isin("cart", "buy")).select("user_id", "item_id", "behavior", "ts")
    events = events.withWatermark("ts", DELAY)
    # Purchases stay in until after the join, as they advance event time too.
    seconds = events.dropDuplicates(["user_id", "item_id", "behavior", "ts"])
    later = events.select(*(F.col(c).alias(f"later_{c}") for c in events.columns))
    settles = F.expr(
        f"later_user_id = user_id AND later_item_id = item_id AND later_ts >= ts AND later_ts <= ts + INTERVAL {REMIND_AFTER_S} SECONDS"
        " AND (later_behavior = 'buy' OR later_ts > ts)"
    )
    carted_at_ms = F.unix_millis("ts")
    reminders = (
        seconds.join(later, settles, "left_outer")
        .where("behavior = 'cart' AND later_ts IS NULL")
        .select("user_id", "item_id", carted_at_ms.alias("carted_at_ms"), (carted_at_ms + REMIND_AFTER_S * 1000).alias("remind_at_ms"))
    )
    return write_append(reminders, output, checkpoint, trigger, state_partitions=state_partitions)


def credited_purchases_stream(
    records: DataFrame, output: str, checkpoint: str, *, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Append every purchase message with the shopper's last view of the item in the day before, or null.

    Rows (partition, offset, user_id, item_id, bought_at_ms, viewed_at_ms), each
    once, when no earlier view can arrive any more.
    """
    events = timely_topic_events(records)
    purchases = events.where("behavior = 'buy'").select("partition", "offset", "user_id", "item_id", F.col("ts").alias("bought_at"))
    views = events.where("behavior = 'pv'").select(F.col("user_id").alias("viewer"), F.col("item_id").alias("viewed"), F.col("ts").alias("viewed_at"))
    in_time = F.expr(
        f"viewer = user_id AND viewed = item_id AND viewed_at <= bought_at AND viewed_at >= bought_at - INTERVAL {CREDIT_WITHIN}"
    )
    credited = (
        purchases.withWatermark("bought_at", DELAY)
        .join(views.withWatermark("viewed_at", DELAY), in_time, "left_outer")
        .groupBy("partition", "offset", "user_id", "item_id", "bought_at")
        .agg(F.max("viewed_at").alias("viewed_at"))
        .select(
            "partition", "offset", "user_id", "item_id",
            F.unix_millis("bought_at").alias("bought_at_ms"), F.unix_millis("viewed_at").alias("viewed_at_ms"),
        )
    )
    return write_append(credited, output, checkpoint, trigger, state_partitions=state_partitions)


_TIMELY = f"""
decoded AS (
  SELECT "partition", "offset", epoch_us("timestamp") AS sent_us, try(decode(value)) AS value FROM behavior_messages
),{behavior_parsed("decoded", '"partition", "offset", sent_us')},
timely AS (
  SELECT * FROM behavior_valid WHERE ts_s * 1000000 BETWEEN sent_us - 30 * 86400000000 AND sent_us
)"""

# What the streams append over the whole topic if no message is more than three hours behind.
CART_REMINDERS_SQL = f"""WITH {_TIMELY},
carts AS (SELECT DISTINCT user_id, item_id, ts_s FROM timely WHERE behavior = 'cart')
SELECT user_id, item_id, ts_s * 1000 AS carted_at_ms, (ts_s + 3600) * 1000 AS remind_at_ms FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM timely b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                  AND (b.behavior = 'buy' AND b.ts_s BETWEEN c.ts_s AND c.ts_s + 3600
                       OR b.behavior = 'cart' AND b.ts_s BETWEEN c.ts_s + 1 AND c.ts_s + 3600))"""

CREDITED_PURCHASES_SQL = f"""WITH {_TIMELY}
SELECT b."partition", b."offset", b.user_id, b.item_id, b.ts_s * 1000 AS bought_at_ms, max(v.ts_s) * 1000 AS viewed_at_ms
FROM timely b LEFT JOIN timely v
  ON v.behavior = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id AND v.ts_s BETWEEN b.ts_s - 86400 AND b.ts_s
WHERE b.behavior = 'buy' GROUP BY ALL"""
