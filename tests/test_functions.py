"""Small column helpers: durations, exact floor division, time text."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickrank.functions.durations import to_micros
from clickrank.functions.numbers import ceil_div, floor_div
from clickrank.functions.text import epoch_ms_text


def test_durations():
    assert to_micros("1 hour") == 3_600_000_000
    assert to_micros("5 minutes") == to_micros(timedelta(minutes=5))
    assert to_micros(7) == 7
    with pytest.raises(ValueError):
        to_micros("five minutes please")


def test_floor_and_ceil_division_are_exact(spark):
    values = [-601, -600, -1, 0, 1, 599, 600, 9_223_372_036_854_000_000]
    df = spark.createDataFrame([(v,) for v in values], "a long")
    rows = df.select("a", floor_div(F.col("a"), 300).alias("f"), ceil_div(F.col("a"), 300).alias("c")).collect()
    for r in rows:
        assert r.f == r.a // 300 and r.c == -((-r.a) // 300)


def civil_text(ms: int) -> str:
    """The same text computed independently: proleptic Gregorian date from days since 1970."""
    days, in_day = divmod(ms, 86_400_000)
    z = days + 719_468
    era = z // 146_097
    doe = z - era * 146_097
    yoe = (doe - doe // 1460 + doe // 36_524 - doe // 146_096) // 365
    doy = doe - (365 * yoe + yoe // 4 - yoe // 100)
    mp = (5 * doy + 2) // 153
    day = doy - (153 * mp + 2) // 5 + 1
    month = mp + 3 if mp < 10 else mp - 9
    year = yoe + era * 400 + (1 if month <= 2 else 0)
    h, rest = divmod(in_day, 3_600_000)
    m, rest = divmod(rest, 60_000)
    sec, milli = divmod(rest, 1000)
    return f"{year:04d}-{month:02d}-{day:02d} {h:02d}:{m:02d}:{sec:02d}.{milli // 100}"


def test_time_text_before_1970_and_after_9999(spark):
    values = [-1, 0, 1_704_071_100_123, 951_782_400_000, 1_867_531_016_123_000]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [r.t for r in df.select(epoch_ms_text(F.col("ms")).alias("t")).collect()]
    assert got[:3] == ["1969-12-31 23:59:59.9", "1970-01-01 00:00:00.0", "2024-01-01 01:05:00.1"]
    assert got[3] == "2000-02-29 00:00:00.0"
    assert got == [civil_text(v) for v in values]
