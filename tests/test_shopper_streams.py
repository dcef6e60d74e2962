"""Cart reminders and credited purchases over a made-up topic, stopped half way, against plain loops."""

from __future__ import annotations

import datetime
import os
import random
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickrank.streaming import shoppers
from tests.rows import DAY0

HOUR = 3_600


def made_up_messages() -> list[list[tuple]]:
    """Four batches of (user, item, behaviour, second, message time), up to three hours out of order, some sent twice."""
    draw = random.Random(8)
    events = []
    for _ in range(400):
        second = DAY0 + draw.randrange(0, 30 * HOUR, 600)
        events.append((draw.randrange(4), draw.randrange(3), draw.choice(["pv", "pv", "cart", "cart", "buy"]), second))
    events += [(9, 9, "cart", DAY0), (9, 9, "buy", DAY0 + HOUR), (9, 8, "cart", DAY0), (9, 8, "buy", DAY0 + HOUR + 1)]
    events += [(8, 8, "pv", DAY0), (8, 8, "buy", DAY0 + 24 * HOUR), (8, 7, "pv", DAY0), (8, 7, "buy", DAY0 + 24 * HOUR + 1)]
    order = sorted(events, key=lambda e: e[3] + draw.randrange(3 * HOUR))
    order = [e for i, e in enumerate(order) for _ in range(2 if i % 10 == 0 else 1)]
    size = len(order) // 4 + 1
    return [[(*e, DAY0 + 40 * HOUR) for e in order[at : at + size]] for at in range(0, len(order), size)]


END = [(0, 0, behavior, DAY0 + 400 * HOUR, DAY0 + 400 * HOUR) for behavior in ("pv", "buy")]
# Times that can't be true: sent before it happened, and more than 30 days after.
WILD = [(1, 1, "buy", DAY0 + 999 * HOUR, DAY0), (1, 1, "buy", DAY0 - 31 * 24 * HOUR, DAY0)]


def write_batch(folder: str, number: int, rows: list[tuple], first_offset: int) -> None:
    utc = datetime.UTC
    table = pa.table(
        {
            "key": pa.nulls(len(rows), pa.binary()),
            "value": [f"{u},{i},1,{b},{t}".encode() for u, i, b, t, _ in rows],
            "topic": ["t"] * len(rows),
            "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array(range(first_offset, first_offset + len(rows)), pa.int64()),
            "timestamp": pa.array([datetime.datetime.fromtimestamp(sent, utc) for *_, sent in rows], pa.timestamp("us", "UTC")),
            "timestampType": pa.array([0] * len(rows), pa.int32()),
        }
    )
    path = os.path.join(folder, f"{number:03d}.parquet")
    pq.write_table(table, path)
    at = time.time() - 3600 + number
    os.utime(path, (at, at))


@pytest.mark.parametrize("complete_s, due", [(3_599, []), (3_600, [0]), (9_000, [0, 5_000])])
def test_a_cart_is_due_after_an_hour(complete_s, due):
    assert shoppers.abandoned([0, 5_000], [3_601], complete_s) == due
    assert shoppers.abandoned([0], [3_600], complete_s) == []
