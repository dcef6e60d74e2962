"""Streaming sliding-window counts and rankings.

A window's counts are final when the event-time watermark passes its end, and are
written once, then.  Every valid row advances event time, matching or not.

Spark's own windowed aggregation keeps a state row for each window and key, twelve
for every rarely seen key with hour-long windows that slide by five minutes.  So
it only counts rows per window here, without a key, which tells which windows
have closed.  Matching rows are counted per pane and key, in a small table beside
the checkpoint's own files, and running totals over the panes give the counts of the
windows that closed.  Panes whose windows have all closed are dropped.

``row_number`` is not available on a stream, but every count of a window is final
in the same micro-batch.  So each micro-batch's closed windows are ranked as a
batch DataFrame and written to a folder named by the batch id.  A micro-batch
replayed after a failure overwrites its own folder, so no window is emitted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickrank.functions.durations import spark_interval, to_micros
from clickrank.functions.windows import SlidingWindows, window_end_ms
from clickrank.operators.ranking import top_n_of_all
from clickrank.operators.window_counts import window_sums

BATCH_ID_COLUMN = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTINGS = {
    # Window state off the JVM heap, committed as small changelogs.
    "rocksdb": {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    },
    # Whatever the session is configured with.
    "session": {},
}


@contextmanager
def stream_settings(spark, state_partitions: int | None = None, state_store: str = "rocksdb"):
    """Settings a query takes when it starts; the session's own values come back afterwards.

    ``state_partitions`` is the number of state-store (and shuffle) partitions
    and ``state_store`` the state backend: ``"rocksdb"`` keeps window state
    on local disk with bounded memory, which suits large state, ``"session"``
    keeps the session's configuration.  Both are fixed when a query first
    starts on a checkpoint; a restart keeps what the checkpoint recorded.
    Size the partitions to the cluster (a small multiple of the total cores);
    None keeps the session's.
    """
    settings = dict(STATE_STORE_SETTINGS[state_store])
    if state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(int(state_partitions))
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _with_room_for_windows(ts: Column, size, slide) -> Column:
    """``ts``, moved inwards if it lies so near an end of the 64-bit range that its windows overflow it.

    No result changes: windows before 1970 are late from the start, and those
    at the far end never close, as no event time can pass them.
    """
    farthest = 2**63 - 1 - to_micros(size) - 2 * to_micros(slide)
    return F.timestamp_micros(F.greatest(F.least(F.unix_micros(ts), F.lit(farthest)), F.lit(-farthest)))


def windowed_counts_stream(
    events: DataFrame,
    keys: str | Sequence[str],
    *,
    size="1 hour",
    slide="5 minutes",
    delay="0 seconds",
    ts: str = "ts",
    where: Column | None = None,
) -> DataFrame:
    """Streaming ``(window_end_ms, *keys, cnt)``, each row final when emitted (append mode).

    ``delay`` is the tolerated disorder: a row is dropped from a window only if
    the watermark (largest event time of earlier micro-batches minus
    ``delay``) has already passed that window's end.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counted = F.count_if(where) if where is not None else F.count(F.lit(1))
    return (
        events.withColumn(ts, _with_room_for_windows(F.col(ts), size, slide))
        .withWatermark(ts, spark_interval(delay))
        .groupBy(F.window(ts, spark_interval(size), spark_interval(slide)).alias("window"), *keys)
        .agg(counted.alias("cnt"))
        .where(F.col("cnt") > 0)
        .select(window_end_ms(F.col("window")).alias("window_end_ms"), *keys, F.col("cnt").cast("bigint"))
    )


def write_append(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
    state_partitions: int | None = None, state_store: str = "rocksdb",
) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes it exactly once."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_settings(stream.sparkSession, state_partitions, state_store):
        return writer.start()


def write_closed_windows(
    events: DataFrame,
    key: str,
    path: str,
    checkpoint: str,
    *,
    where: Column,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    size="1 hour",
    slide="5 minutes",
    delay="0 seconds",
    trigger: dict | None = None,
    output_format: str = "parquet",
    state_partitions: int | None = None,
    state_store: str = "rocksdb",
    after_write: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Write ``(window_end_ms, key, cnt)`` of each window once, when it closes, under ``path/batch_id=N``.

    ``where`` selects the events to count; all of them advance event time.  A row
    is lost only from windows that had closed before its micro-batch.
    ``transform`` gets the counts of the windows that a micro-batch closed, and
    its result is written instead.  Writing by batch id makes a replayed
    micro-batch overwrite its own output, so the sink is exactly once even though
    ``foreachBatch`` is at least once.  ``after_write`` gets the written rows, read back.
    """
    geometry = SlidingWindows.of(size, slide)
    spark = events.sparkSession
    closing = windowed_counts_stream(events, [], size=size, slide=slide, delay=delay).select("window_end_ms")
    matching = events.where(where).select(key, geometry.pane(F.col("ts")).alias("pane"))
    # Micro-batches hold matching rows, and one row without a pane for each window that closes.
    stream = matching.unionByName(closing, allowMissingColumns=True)
    held_schema = T.StructType([*stream.schema.fields, T.StructField("pane_cnt", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two tables take turns, so that a replayed micro-batch finds the one before it unchanged.
        before, now = (f"{checkpoint}/panes/{(batch_id + turn) % 2}" for turn in (1, 0))
        rows, closed_ms = batch.withColumn("pane_cnt", F.lit(1).cast("bigint")), 0
        if batch_id:
            held = batch.sparkSession.read.schema(held_schema).parquet(before)
            closed_ms = held.agg(F.max("window_end_ms")).first()[0] or 0
            rows = rows.unionByName(held)
        still_open = geometry.last_end_ms(F.col("pane")) > closed_ms
        (
            rows.where(still_open | (F.col("window_end_ms") >= closed_ms))
            .groupBy("window_end_ms", "pane", key)
            .agg(F.sum("pane_cnt").alias("pane_cnt"))
            .write.mode("overwrite")
            .parquet(now)
        )

        held = spark.read.schema(held_schema).parquet(now)
        closed = held.where(F.col("window_end_ms") > closed_ms).select("window_end_ms")
        last_ms = closed.agg(F.max("window_end_ms")).first()[0]
        panes = held.where(F.col("pane").isNotNull() & (geometry.first_end_ms(F.col("pane")) <= F.lit(last_ms)))
        counts = window_sums(panes, key, geometry, {"cnt": "pane_cnt"}).join(F.broadcast(closed), "window_end_ms", "left_semi")
        if last_ms is None:
            counts = counts.limit(0)
        out = transform(counts) if transform else counts
        folder = f"{path}/{BATCH_ID_COLUMN}={batch_id}"
        out.write.mode("overwrite").format(output_format).save(folder)
        if after_write:
            after_write(spark.read.schema(out.schema).format(output_format).load(folder))

    writer = (
        stream.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_settings(spark, state_partitions, state_store):
        return writer.start()


def top_n_of_closed(key: str, n: int) -> Callable[[DataFrame], DataFrame]:
    """A ``write_closed_windows`` transform that ranks the windows that a micro-batch closed."""
    return lambda counts: top_n_of_all(counts, key, n)


def to_console_stream(stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every appended row of a stream to the console, text untruncated."""
    return (
        stream.writeStream.outputMode("append")
        .format("console")
        .option("truncate", False)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
