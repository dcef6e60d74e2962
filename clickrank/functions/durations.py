"""Turn window sizes such as ``"1 hour"`` or ``timedelta(minutes=5)`` into microseconds."""

from __future__ import annotations

from datetime import timedelta

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def to_micros(duration: str | timedelta | int) -> int:
    """Microseconds in ``duration``.

    Accepts a ``timedelta``, an integer number of microseconds, or text of the
    form ``"<n> <unit>"`` with units from microsecond to week (plural allowed).
    """
    if isinstance(duration, timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    if isinstance(duration, int):
        return duration
    parts = duration.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"expected '<number> <unit>', got {duration!r}")
    amount, unit = parts
    unit = unit[:-1] if unit.endswith("s") else unit
    if unit not in _UNIT_MICROS:
        raise ValueError(f"unknown time unit in {duration!r}")
    return int(amount) * _UNIT_MICROS[unit]


def spark_interval(duration: str | timedelta | int) -> str:
    """The same duration as text that ``F.window`` and ``withWatermark`` accept."""
    return f"{to_micros(duration)} microseconds"
