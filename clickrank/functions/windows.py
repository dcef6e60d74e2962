"""Sliding event-time windows as integer arithmetic.

Windows last ``size``, start at every multiple of ``slide`` since the epoch and
hold ``start <= ts < end``.  Time is cut into panes of ``gcd(size, slide)``;
every instant of a pane falls in exactly the same windows, so events can be
counted per pane first and each pane count then spread to its windows.  That
keeps the fan-out (``size / slide`` copies) after the first aggregation
instead of before it.

All arithmetic stays in 64-bit integers and is exact for negative and very
large timestamps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions.durations import to_micros
from clickrank.functions.numbers import ceil_div, floor_div

MICROS_PER_MILLI = 1_000


@dataclass(frozen=True)
class SlidingWindows:
    """Window geometry in microseconds."""

    size_us: int
    slide_us: int

    @classmethod
    def of(cls, size, slide) -> "SlidingWindows":
        size_us, slide_us = to_micros(size), to_micros(slide)
        if size_us <= 0 or slide_us <= 0:
            raise ValueError("window size and slide must be positive")
        if size_us % MICROS_PER_MILLI or slide_us % MICROS_PER_MILLI:
            raise ValueError("window size and slide must be whole milliseconds")
        return cls(size_us, slide_us)

    @property
    def pane_us(self) -> int:
        return math.gcd(self.size_us, self.slide_us)

    @property
    def windows_per_event(self) -> int:
        return -(-self.size_us // self.slide_us)

    def pane(self, ts: Column) -> Column:
        """Index of the pane holding timestamp ``ts``."""
        return floor_div(F.unix_micros(ts), self.pane_us)

    @property
    def slide_ms(self) -> int:
        return self.slide_us // MICROS_PER_MILLI

    def first_end_ms(self, pane: Column) -> Column:
        """End (epoch ms) of the first window that holds pane ``pane``.

        With pane width g, slide S*g and size Z*g, the windows are those
        starting at m*S*g for ceil((q + 1 - Z) / S) <= m <= floor(q / S).
        """
        s, z = self.slide_us // self.pane_us, self.size_us // self.pane_us
        return (ceil_div(pane + F.lit(1 - z), s) * s + z) * (self.pane_us // MICROS_PER_MILLI)

    def last_end_ms(self, pane: Column) -> Column:
        """End (epoch ms) of the last window that holds pane ``pane``."""
        s, z = self.slide_us // self.pane_us, self.size_us // self.pane_us
        return (floor_div(pane, s) * s + z) * (self.pane_us // MICROS_PER_MILLI)

    def window_ends_ms(self, pane: Column) -> Column:
        """Array of the end (epoch ms) of every window that holds pane ``pane``."""
        return F.sequence(self.first_end_ms(pane), self.last_end_ms(pane), F.lit(self.slide_ms).cast("bigint"))


def window_end_ms(window: Column) -> Column:
    """End of a ``F.window`` struct in epoch milliseconds."""
    return F.unix_millis(window.getField("end"))
