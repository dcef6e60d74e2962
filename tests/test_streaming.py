"""Streaming jobs on small replays: one file per micro-batch, in order of arrival.

These pin how event time, lateness and end of input behave: a window is
emitted once, when the watermark passes its end; a row is lost only from
windows that had already closed when it arrived.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clickrank.streaming import jobs
from clickrank.streaming.__main__ import main
from tests.rows import DAY0, F1_LINES

END = f"0,0,0,buy,{DAY0 + 86_400}"


def pv(item: int, m: float) -> str:
    return f"1,{item},1,pv,{int(DAY0 + m * 60)}"


def replay(batches: list[list[str]]) -> str:
    """A folder with one line file per batch, modification times increasing."""
    folder = tempfile.mkdtemp(prefix="replay-")
    start = time.time() - 3600
    for i, lines in enumerate(batches):
        path = os.path.join(folder, f"{i:03d}.parquet")
        table = pa.table(
            {
                "value": pa.array(lines, pa.string()),
                "source_file": pa.array([f"f{i:03d}"] * len(lines), pa.string()),
                "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
            }
        )
        pq.write_table(table, path)
        os.utime(path, (start + i, start + i))
    return folder


def read(spark, path):
    return spark.read.parquet(path).drop("batch_id")


def windows_of(spark, out, item):
    rows = read(spark, out).where(F.col("item_id") == item).collect()
    return sorted(r.window_end_ms for r in rows)


def topic_replay(batches: list[list[str]]) -> str:
    """A folder with one file of topic records per batch, modification times increasing."""
    folder = tempfile.mkdtemp(prefix="topic-")
    start = time.time() - 3600
    offset = 0
    for i, lines in enumerate(batches):
        n = len(lines)
        table = pa.table(
            {
                "key": pa.array([None] * n, pa.binary()),
                "value": pa.array([line.encode() for line in lines], pa.binary()),
                "topic": pa.array(["behavior-events"] * n, pa.string()),
                "partition": pa.array([0] * n, pa.int32()),
                "offset": pa.array(range(offset, offset + n), pa.int64()),
                "timestamp": pa.array([None] * n, pa.timestamp("us", tz="UTC")),
                "timestampType": pa.array([0] * n, pa.int32()),
            }
        )
        offset += n
        path = os.path.join(folder, f"{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (start + i, start + i))
    return folder


def test_command_line_runs_a_stream_and_prints_each_block_once(spark, capfd, tmp_path):
    main(
        ["hot_items_report", "--records", topic_replay([F1_LINES, [END]]), "--output", str(tmp_path / "data"),
         "--checkpoint", str(tmp_path / "ckpt"), "--print", "--top", "1"],
        spark,
    )
    printed = capfd.readouterr().out
    assert printed.count("窗口结束时间") == 13 and "No1:" in printed and "No2:" not in printed
    assert read(spark, str(tmp_path / "data")).count() == 13


def test_command_line_refuses_options_a_job_does_not_take(spark, tmp_path):
    paths = ["--output", str(tmp_path / "data"), "--checkpoint", str(tmp_path / "ckpt")]
    for wrong in (["requests", "--lines", "in", "--top", "3"], ["hot_items", "--records", "in"], ["hot_items_report", "--servers", "host:1"]):
        with pytest.raises(SystemExit):
            main([*wrong, *paths], spark)
