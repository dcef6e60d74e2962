"""Batch jobs over the behaviour topic: publishing lines and recomputing hot items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.ingest import behavior_topic_events, behavior_topic_rejects
from clickrank.operators.ranking import top_n_of_all
from clickrank.operators.window_counts import sliding_window_counts
from clickrank.plans.items import SIZE, SLIDE, TOP_N, is_page_view
from clickrank.plans.sql_parts import behavior_parsed, ranked, sliding_counts
from clickrank.sources.tables import behavior_lines, behavior_messages
from clickrank.sources.topics import line_messages, publish


def publish_behavior_lines(
    spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None,
    topic: str = "behavior-events",
) -> DataFrame:
    """Messages for every stored behaviour line, valid or not: (key null, value bytes).

    With ``bootstrap_servers`` the messages are also written to ``topic``.
    Nothing is validated or parsed, and none is dropped.
    """
    messages = line_messages(behavior_lines(spark, data_dir))
    if bootstrap_servers:
        publish(messages, bootstrap_servers, topic)
    return messages


PUBLISH_BEHAVIOR_LINES_SQL = "SELECT NULL::BLOB AS key, encode(value) AS value FROM behavior_lines"


def hot_items_topic_batch(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Hot items recomputed in batch from the stored copy of the behaviour topic."""
    return hot_items_of_records(behavior_messages(spark, data_dir), n)


def hot_items_of_records(records: DataFrame, n: int = TOP_N) -> DataFrame:
    """Hot items of topic records, stored or read with ``clickrank.sources.topics.read_retained_topic``.

    Messages that are missing, not UTF-8 or not a valid line are skipped; a
    message sent twice counts twice.
    """
    events = behavior_topic_events(records, on_error="drop")
    counts = sliding_window_counts(events, "item_id", size=SIZE, slide=SLIDE, where=is_page_view())
    return top_n_of_all(counts, "item_id", n).select("window_end_ms", "item_id", "cnt", "row_num")


# Topic records decoded and checked: a message is valid when its value is present,
# is UTF-8 and is a valid behaviour line.
TOPIC_PARSED = (
    """
decoded AS (
  SELECT "partition", "offset", value AS raw, try(decode(value)) AS value FROM behavior_messages
),"""
    + behavior_parsed("decoded", '"partition", "offset", raw')
    + """,
topic_checked AS (
  SELECT "partition", "offset", raw, user_id, item_id, category_id, behavior, ts_s,
    CASE WHEN raw IS NULL THEN 'value is missing'
         WHEN value IS NULL THEN 'value is not UTF-8'
         ELSE reason END AS reason
  FROM behavior_checked
),
topic_valid AS (SELECT * FROM topic_checked WHERE reason IS NULL)"""
)

BEHAVIOR_TOPIC_EVENTS_SQL = f"""WITH {TOPIC_PARSED}
SELECT "partition", "offset", user_id, item_id, category_id, behavior,
       make_timestamptz(ts_s * 1000000) AS ts
FROM topic_valid"""

BEHAVIOR_TOPIC_REJECTS_SQL = f"""WITH {TOPIC_PARSED}
SELECT "partition", "offset", raw AS value, reason FROM topic_checked WHERE reason IS NOT NULL"""

# The page-view ranking with the topic records as input.
HOT_ITEMS_TOPIC_BATCH_SQL = f"""WITH {TOPIC_PARSED},
pv AS (SELECT * FROM topic_valid WHERE behavior = 'pv'),
counts AS ({sliding_counts("pv", "item_id")})
SELECT window_end_ms, item_id, cnt, row_num FROM ({ranked("counts", "item_id")})"""


def behavior_topic_events_batch(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed events (partition, offset, five fields) of every valid retained message."""
    return behavior_topic_events(behavior_messages(spark, data_dir), on_error=on_error)


def behavior_topic_rejects_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained messages that are missing, not UTF-8 or not a valid line, with a reason."""
    return behavior_topic_rejects(behavior_messages(spark, data_dir))
