"""Requests of one client address grouped into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.numbers import floor_div
from clickrank.plans.pages import valid_requests
from clickrank.plans.sql_parts import ACCESS_LOG_PARSED

LONGEST_PAUSE_MS = 30 * 60 * 1000
MILLIS_PER_HOUR = 3_600_000


def _merged(parts: DataFrame, keys: str) -> DataFrame:
    """Join parts of visits that are no longer pause apart, within each group of ``keys``."""
    order = f"PARTITION BY {keys} ORDER BY first"
    return (
        parts.selectExpr("*", f"lag(end_ms) OVER ({order}) AS end_before")
        .selectExpr("*", f"count_if(end_before IS NULL OR start_ms - end_before > {LONGEST_PAUSE_MS}) OVER ({order}) AS visit")
        .groupBy(*keys.split(", "), "visit")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("requests").alias("requests"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("visit")
    )


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits (ip, start_ms, end_ms, requests, entry_url, exit_url), ended by a pause of over 30 minutes.

    Requests are grouped within each hour of an address first, which leaves two
    parts at most; the parts of all hours are then joined.  So the requests of a
    busy crawler are spread over many tasks.
    """
    at = F.unix_millis("ts")
    place = F.struct(at.alias("at"), "source_file", "line_no", "url")
    single = valid_requests(spark, data_dir).select(
        "ip", floor_div(at, MILLIS_PER_HOUR).alias("hour"), at.alias("start_ms"), at.alias("end_ms"),
        F.lit(1).cast("bigint").alias("requests"), place.alias("first"), place.alias("last"),
    )
    visits = _merged(_merged(single, "ip, hour").drop("hour"), "ip")
    return visits.select(
        "ip", "start_ms", "end_ms", "requests", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url")
    )


SITE_VISITS_SQL = f"""WITH {ACCESS_LOG_PARSED},
gaps AS (SELECT *, ts_s - lag(ts_s) OVER w AS gap FROM access_valid WINDOW w AS (PARTITION BY ip ORDER BY ts_s, source_file, line_no)),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY ip ORDER BY ts_s, source_file, line_no
             ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT ip, min(ts_s) * 1000 AS start_ms, max(ts_s) * 1000 AS end_ms, count(*) AS requests,
  arg_min(url, (ts_s, source_file, line_no)) AS entry_url, arg_max(url, (ts_s, source_file, line_no)) AS exit_url
FROM numbered GROUP BY ip, visit"""
