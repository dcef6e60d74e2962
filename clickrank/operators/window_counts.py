"""Count events per key over sliding event-time windows (batch).

Plan: count per (pane, key) with a map-side partial aggregate, which shrinks
hot keys to one row per pane, and deal the pane counts out by key.  A pane adds
its count to a key's sum at the first window that holds it and takes it away
behind the last one.  So a running total in window order gives all window counts:
two rows are sorted for each pane count, however many windows hold it, and the
row for each window is written as it is made, never kept or shuffled.

The two halves are separate functions so that jobs needing several window
counts over the same events (for example before and after a cut-off) can
share one pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.windows import SlidingWindows

DEFAULT_SIZE = "1 hour"
DEFAULT_SLIDE = "5 minutes"


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def pane_counts(
    events: DataFrame,
    keys: str | Sequence[str],
    geometry: SlidingWindows,
    *,
    ts: str = "ts",
    where: Column | None = None,
) -> DataFrame:
    """Rows ``(pane, *keys, pane_cnt)``: events per pane of ``geometry`` and key."""
    keys = _as_list(keys)
    if where is not None:
        events = events.where(where)
    return (
        events.select(*keys, geometry.pane(F.col(ts)).alias("pane"))
        .groupBy("pane", *keys)
        .agg(F.count(F.lit(1)).alias("pane_cnt"))
    )


def window_sums(
    panes: DataFrame, keys: str | Sequence[str], geometry: SlidingWindows, sums: dict[str, str]
) -> DataFrame:
    """Rows ``(window_end_ms, *keys, *sums)``: pane columns summed over every window and key.

    ``sums`` maps the name of each result to its pane column, which holds no
    negative numbers; windows where the first sum is 0 are left out.
    """
    keys = _as_list(keys)
    first, last = geometry.first_end_ms(F.col("pane")), geometry.last_end_ms(F.col("pane"))
    steps = (panes.repartition(*keys) if keys else panes).select(
        *keys,
        F.inline(F.array(
            F.struct(first.alias("_from"), *(F.col(c).alias(name) for name, c in sums.items())),
            F.struct((last + geometry.slide_ms).alias("_from"), *((-F.col(c)).alias(name) for name, c in sums.items())),
        )),
    )
    in_order = Window.partitionBy(*keys).orderBy("_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select(
        *keys, "_from", F.lead("_from").over(in_order).alias("_next"),
        *(F.sum(name).over(so_far).cast("bigint").alias(name) for name in sums),
    )
    # Of steps at the same window only the last one has the whole total.
    standing = totals.where((F.col("_next") > F.col("_from")) & (F.col(next(iter(sums))) > 0))
    ends = F.sequence("_from", F.col("_next") - geometry.slide_ms, F.lit(geometry.slide_ms).cast("bigint"))
    return standing.select(F.explode(ends).alias("window_end_ms"), *keys, *sums)


def spread_to_windows(panes: DataFrame, keys: str | Sequence[str], geometry: SlidingWindows) -> DataFrame:
    """Rows ``(window_end_ms, *keys, cnt)`` from pane counts; other pane columns are summed over."""
    keys = _as_list(keys)
    if keys:
        return window_sums(panes, keys, geometry, {"cnt": "pane_cnt"})
    # Without a key there is one row for each pane, and no way to deal them out but by window.
    spread = panes.select(F.explode(geometry.window_ends_ms(F.col("pane"))).alias("window_end_ms"), "pane_cnt")
    return spread.groupBy("window_end_ms").agg(F.sum("pane_cnt").cast("bigint").alias("cnt"))


def sliding_window_counts(
    events: DataFrame,
    keys: str | Sequence[str],
    *,
    size="1 hour",
    slide="5 minutes",
    ts: str = "ts",
    where: Column | None = None,
) -> DataFrame:
    """Rows ``(window_end_ms, *keys, cnt)``, one per window and key with at least one event.

    ``where`` selects the events to count (for example page views only).
    Duplicate events count separately.  ``window_end_ms`` is the end of the
    window in epoch milliseconds.
    """
    geometry = SlidingWindows.of(size, slide)
    return spread_to_windows(pane_counts(events, keys, geometry, ts=ts, where=where), keys, geometry)


def distinct_per_window(
    events: DataFrame,
    value: str,
    *,
    size="1 hour",
    slide="1 hour",
    ts: str = "ts",
    where: Column | None = None,
    name: str = "distinct_cnt",
) -> DataFrame:
    """Rows ``(window_end_ms, <name>)``: how many distinct ``value``s each window holds.

    Exact.  Values are first made distinct per pane (a partial aggregate, so a
    value with a third of all rows becomes one row per pane), then spread to
    windows, made distinct per window and counted with a partial count.  No
    window's values are gathered into one place.
    """
    geometry = SlidingWindows.of(size, slide)
    if where is not None:
        events = events.where(where)
    per_pane = events.select(geometry.pane(F.col(ts)).alias("pane"), value).distinct()
    per_window = per_pane.select(
        F.explode(geometry.window_ends_ms(F.col("pane"))).alias("window_end_ms"), value
    ).distinct()
    return per_window.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias(name))
