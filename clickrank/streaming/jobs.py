"""End-to-end streaming jobs over behaviour files, access-log files and the behaviour topic.

Every job takes a streaming DataFrame (from ``clickrank.streaming.sources`` or
``clickrank.sources.topics.read_topic``), an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``.  Progress and window state
live in the checkpoint, so a stopped job restarted on the same checkpoint
reads every file or message once and emits every window once.

Defaults: one-hour windows sliding by five minutes, top five; behaviour
streams tolerate no disorder, access logs one minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrank.functions.access_log import GET
from clickrank.functions.behavior import PAGE_VIEW
from clickrank.operators.ingest import (
    access_log_events,
    behavior_events,
    behavior_topic_events,
    behavior_topic_rejects,
)
from clickrank.operators.report import leaderboard, print_leaderboard
from clickrank.streaming.windowed import (
    top_n_of_closed,
    windowed_counts_stream,
    write_append,
    write_closed_windows,
)

SIZE = "1 hour"
SLIDE = "5 minutes"
BEHAVIOR_DELAY = "0 seconds"
ACCESS_LOG_DELAY = "1 minute"
TOP_N = 5


def _write_page_views(events: DataFrame, output: str, checkpoint: str, **options) -> StreamingQuery:
    return write_closed_windows(
        events, "item_id", output, checkpoint, where=F.col("behavior") == PAGE_VIEW, size=SIZE, slide=SLIDE, **options
    )


def _write_gets(requests: DataFrame, output: str, checkpoint: str, **options) -> StreamingQuery:
    return write_closed_windows(
        requests, "url", output, checkpoint, where=F.col("method") == GET, size=SIZE, slide=SLIDE, **options
    )


# ---------------------------------------------------------------- behaviour files


def item_window_counts_stream(
    lines: DataFrame, output: str, checkpoint: str, *, delay: str = BEHAVIOR_DELAY,
    on_error: str = "drop", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append (window_end_ms, item_id, cnt) page-view counts, each once when its window closes."""
    events = behavior_events(lines, on_error=on_error)
    return _write_page_views(
        events, output, checkpoint, delay=delay, trigger=trigger, state_partitions=state_partitions
    )


def hot_items_stream(
    lines: DataFrame, output: str, checkpoint: str, *, n: int = TOP_N, delay: str = BEHAVIOR_DELAY,
    on_error: str = "drop", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed window's top ``n`` items (window_end_ms, item_id, cnt, row_num)."""
    events = behavior_events(lines, on_error=on_error)
    return _write_page_views(
        events, output, checkpoint, transform=top_n_of_closed("item_id", n), delay=delay, trigger=trigger,
        state_partitions=state_partitions,
    )


def window_event_counts_stream(
    lines: DataFrame, output: str, checkpoint: str, *, delay: str = BEHAVIOR_DELAY,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append (window_end_ms, counted): valid behaviour rows a windowed stream counted per window.

    Compared with a batch count of the same rows, this gives how many rows
    the stream dropped as too late (see ``late_event_report``).
    """
    events = behavior_events(lines, on_error="drop")
    counts = windowed_counts_stream(events, [], size=SIZE, slide=SLIDE, delay=delay)
    return write_append(
        counts.withColumnRenamed("cnt", "counted"), output, checkpoint, trigger,
        state_partitions=state_partitions,
    )


def late_event_report(all_rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Per window, rows a stream dropped as late: (window_end_ms, events, counted, dropped).

    ``all_rows`` are the batch counts (window_end_ms, cnt) of every valid row,
    ``counted`` the stream's own counts (window_end_ms, counted).  Only windows
    that lost rows are kept; a window the stream never emitted has counted 0.
    """
    joined = all_rows.join(counted, "window_end_ms", "left").select(
        "window_end_ms",
        F.col("cnt").alias("events"),
        F.coalesce(F.col("counted"), F.lit(0)).cast("bigint").alias("counted"),
    )
    return joined.withColumn("dropped", F.col("events") - F.col("counted")).where(F.col("dropped") > 0)


# ---------------------------------------------------------------- access-log files


def access_log_stream_ingest(
    lines: DataFrame, output: str, checkpoint: str, *, on_error: str = "drop",
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append typed requests of every valid line; no watermark, so late lines are kept."""
    return write_append(
        access_log_events(lines, on_error=on_error), output, checkpoint, trigger,
        state_partitions=state_partitions,
    )


def page_window_counts_stream(
    lines: DataFrame, output: str, checkpoint: str, *, delay: str = ACCESS_LOG_DELAY,
    on_error: str = "drop", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append (window_end_ms, url, cnt) GET counts, tolerating ``delay`` of disorder."""
    requests = access_log_events(lines, on_error=on_error)
    return _write_gets(
        requests, output, checkpoint, delay=delay, trigger=trigger, state_partitions=state_partitions
    )


def hot_pages_stream(
    lines: DataFrame, output: str, checkpoint: str, *, n: int = TOP_N, delay: str = ACCESS_LOG_DELAY,
    on_error: str = "drop", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed window's top ``n`` URLs (window_end_ms, url, cnt, row_num)."""
    requests = access_log_events(lines, on_error=on_error)
    return _write_gets(
        requests, output, checkpoint, transform=top_n_of_closed("url", n), delay=delay, trigger=trigger,
        state_partitions=state_partitions,
    )


# ---------------------------------------------------------------- behaviour topic


def behavior_topic_ingest(
    records: DataFrame, output: str, checkpoint: str, *, on_error: str = "drop",
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append typed events (partition, offset, five fields) of every valid message."""
    return write_append(
        behavior_topic_events(records, on_error=on_error), output, checkpoint, trigger,
        state_partitions=state_partitions,
    )


def behavior_topic_rejects_stream(
    records: DataFrame, output: str, checkpoint: str, *, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append invalid messages (partition, offset, value, reason) to a quarantine table."""
    return write_append(
        behavior_topic_rejects(records), output, checkpoint, trigger,
        state_partitions=state_partitions,
    )


def item_window_counts_topic_stream(
    records: DataFrame, output: str, checkpoint: str, *, delay: str = BEHAVIOR_DELAY,
    on_error: str = "drop", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append page-view counts per item and window from the topic, each once."""
    events = behavior_topic_events(records, on_error=on_error)
    return _write_page_views(
        events, output, checkpoint, delay=delay, trigger=trigger, state_partitions=state_partitions
    )


def hot_items_topic_stream(
    records: DataFrame, output: str, checkpoint: str, *, n: int = TOP_N, delay: str = BEHAVIOR_DELAY,
    on_error: str = "drop", trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each closed window's top ``n`` items from the topic."""
    events = behavior_topic_events(records, on_error=on_error)
    return _write_page_views(
        events, output, checkpoint, transform=top_n_of_closed("item_id", n), delay=delay, trigger=trigger,
        state_partitions=state_partitions,
    )


def hot_items_topic_report(
    records: DataFrame, output: str, checkpoint: str, *, n: int = TOP_N, delay: str = BEHAVIOR_DELAY,
    on_error: str = "drop", print_blocks: bool = False, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append one leaderboard block (window_end_ms, report) per closed window from the topic.

    With ``print_blocks`` each micro-batch's blocks are also printed once they
    are written, in window order.  A micro-batch holds only the windows that closed in it,
    at most one block per window.
    """
    events = behavior_topic_events(records, on_error=on_error)
    rank = top_n_of_closed("item_id", n)
    return _write_page_views(
        events, output, checkpoint, transform=lambda counts: leaderboard(rank(counts), "item_id"), delay=delay,
        trigger=trigger, state_partitions=state_partitions, after_write=print_leaderboard if print_blocks else None,
    )
