"""Text leaderboard: one block per window listing its ranked keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.text import epoch_ms_text


@dataclass(frozen=True)
class ReportLabels:
    """Labels of the leaderboard block.

    The defaults are the established Chinese labels of this report, kept so
    that existing readers of the text keep working: "窗口结束时间" means window
    end time, "商品ID = " item ID, "热门度" popularity.
    """

    window_end: str = "窗口结束时间"
    key: str = "商品ID = "
    count: str = "热门度"
    header_rule: str = "=" * 19
    footer_rule: str = "=" * 21


def leaderboard(ranked: DataFrame, key: str, labels: ReportLabels = ReportLabels()) -> DataFrame:
    """Rows ``(window_end_ms, report)``, one text block per window of a ranking.

    A block is the header rule, the window-end label and time
    (``yyyy-MM-dd HH:mm:ss.S``, UTC) and a newline; then per rank
    ``No<row_num>:<key label><key><count label><cnt>`` and a newline; then the
    footer rule and two newlines.  Each window holds at most N ranked rows, so
    gathering them per window is bounded; the ranking is already partitioned
    by window, so this adds no shuffle.
    """
    entries = F.sort_array(F.collect_list(F.struct("row_num", F.col(key).alias("k"), "cnt")))
    lines = F.transform(
        F.col("entries"),
        lambda e: F.concat(
            F.lit("No"), e["row_num"].cast("string"), F.lit(":" + labels.key),
            e["k"].cast("string"), F.lit(labels.count), e["cnt"].cast("string"), F.lit("\n"),
        ),
    )
    return (
        ranked.groupBy("window_end_ms")
        .agg(entries.alias("entries"))
        .select(
            "window_end_ms",
            F.concat(
                F.lit(labels.header_rule + labels.window_end),
                epoch_ms_text(F.col("window_end_ms")),
                F.lit("\n"),
                F.array_join(lines, ""),
                F.lit(labels.footer_rule + "\n\n"),
            ).alias("report"),
        )
    )


def print_leaderboard(report: DataFrame) -> None:
    """Print every block of a leaderboard, in window order.

    Rows come to the driver one partition at a time (``toLocalIterator``), so
    memory holds one partition of blocks, not the whole report.
    """
    for row in report.orderBy("window_end_ms").toLocalIterator():
        print(row["report"], end="")
