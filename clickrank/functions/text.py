"""Text rendering of epoch times and leaderboard blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions.numbers import floor_div

MILLIS_PER_DAY = 86_400_000


def epoch_ms_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.S`` in UTC (one fraction digit).

    Built from integer parts, so the session time zone plays no part.
    """
    days = floor_div(ms, MILLIS_PER_DAY)
    in_day = ms - days * MILLIS_PER_DAY
    date = F.date_from_unix_date(days.cast("int"))
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%d",
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (in_day / 3_600_000).cast("int"),
        (in_day % 3_600_000 / 60_000).cast("int"),
        (in_day % 60_000 / 1_000).cast("int"),
        (in_day % 1_000 / 100).cast("int"),
    )
