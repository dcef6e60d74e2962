"""Shared pieces of the plain-SQL statements that state what the batch jobs return.

Each job module keeps a top-level ``*_SQL`` constant built from these pieces:
standard SQL over the stored tables (``behavior_lines``, ``access_log_lines``,
``behavior_messages``), written for DuckDB.  The tests run the constant
against the same Parquet tables and compare it row for row with the Spark job,
so the constants document the results independently of the Spark code.
"""

from __future__ import annotations


def behavior_parsed(source: str = "behavior_lines", carry: str = "source_file, line_no") -> str:
    """CTEs parsing the ``value`` lines of ``source``, keeping the ``carry`` columns.

    ``behavior_checked`` has every line with its reject reason (null when
    valid); ``behavior_valid`` the typed fields of the valid lines.
    """
    return f"""
behavior_split AS (
  SELECT {carry}, value, string_split(value, ',') AS f FROM {source}
),
behavior_parsed AS (
  SELECT {carry}, value, len(f) AS n, f[4] AS behavior, f[5] AS ts_text,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS ts_s
  FROM behavior_split
),
behavior_checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'line is missing'
         WHEN value = '' THEN 'empty line'
         WHEN n < 5 THEN 'fewer than five comma-separated fields'
         WHEN user_id IS NULL THEN 'user_id is not a 64-bit integer'
         WHEN item_id IS NULL THEN 'item_id is not a 64-bit integer'
         WHEN category_id IS NULL THEN 'category_id is not a 32-bit integer'
         WHEN NOT regexp_full_match(ts_text, '[+-]?[0-9]+') THEN 'ts is not an integer'
         WHEN ts_s IS NULL OR ts_s NOT BETWEEN -9223372036854 AND 9223372036854 THEN 'ts is out of range'
    END AS reason
  FROM behavior_parsed
),
behavior_valid AS (
  SELECT {carry}, user_id, item_id, category_id, behavior, ts_s
  FROM behavior_checked WHERE reason IS NULL
)"""


# Behaviour lines parsed and validated; one row per line with its reject reason.
BEHAVIOR_PARSED = behavior_parsed()

# Access-log lines parsed and validated; one row per line with its reject reason.
ACCESS_LOG_PARSED = """
access_split AS (
  SELECT source_file, line_no, value, string_split(rtrim(value, ' '), ' ') AS f FROM access_log_lines
),
access_parsed AS (
  SELECT source_file, line_no, value, len(f) AS n, f[1] AS ip, f[2] AS user_id, f[4] AS time_text,
    f[6] AS method, f[7] AS url,
    CASE WHEN regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN string_split_regex(f[4], '[/:]') END AS tp
  FROM access_split
),
access_timed AS (
  SELECT *,
    epoch(try_strptime(printf('%s-%02d-%02d %02d:%02d:%02d', tp[3], tp[2]::INTEGER, tp[1]::INTEGER,
                              tp[4]::INTEGER, tp[5]::INTEGER, tp[6]::INTEGER),
                       '%Y-%m-%d %H:%M:%S'))::BIGINT AS ts_s
  FROM access_parsed
),
access_checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'line is missing'
         WHEN value = '' THEN 'empty line'
         WHEN n < 7 THEN 'fewer than seven space-separated fields'
         WHEN tp IS NULL THEN 'time is not d/M/yyyy:H:m:s'
         WHEN ts_s IS NULL THEN 'time is not a real date and time'
    END AS reason
  FROM access_timed
),
access_valid AS (
  SELECT source_file, line_no, ip, user_id, ts_s, method, url FROM access_checked WHERE reason IS NULL
)"""


def window_ends(ts_seconds: str, slide_s: int) -> str:
    """SQL for the epoch-ms end of the i-th window holding ``ts_seconds``; needs ``r(i)``."""
    pane = f"(({ts_seconds}) - ((({ts_seconds}) % {slide_s}) + {slide_s}) % {slide_s}) // {slide_s}"
    return f"({pane} + i) * {slide_s * 1000}"


def sliding_counts(source: str, keys: str, ts_seconds: str = "ts_s",
                   slide_s: int = 300, windows: int = 12) -> str:
    """SELECT of ``window_end_ms, <keys>, cnt`` from ``source``, windows of ``windows`` slides."""
    return f"""
  SELECT {window_ends(ts_seconds, slide_s)} AS window_end_ms, {keys}, count(*) AS cnt
  FROM {source} CROSS JOIN range(1, {windows + 1}) AS r(i)
  GROUP BY ALL"""


def ranked(source: str, key: str, partition: str = "window_end_ms", n: int = 5) -> str:
    """SELECT of ``source`` with ``row_num`` per partition, count descending then key, top ``n``."""
    return f"""
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY cnt DESC, {key}) AS row_num
  FROM {source}
  QUALIFY row_num <= {n}"""
