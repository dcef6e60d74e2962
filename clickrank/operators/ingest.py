"""Ingest: raw lines and topic records into typed events, and their rejects.

Every line is validated in full.  ``on_error="fail"`` (the default) stops the
job at the first invalid line, ``"drop"`` skips invalid lines; the matching
``*_rejects`` functions give the skipped lines with a reason, so every line
lands in exactly one of the two outputs.

The failure check is a filter predicate, so it runs on every line even when a
later step prunes the columns it reads or filters rows away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions import access_log as log_fields
from clickrank.functions import behavior as behavior_fields

ON_ERROR_MODES = ("fail", "drop")

BEHAVIOR_EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]
REQUEST_COLUMNS = ["ip", "user_id", "ts", "method", "url"]


def bind_once(df: DataFrame, keep: list[str], value: Column, name: str) -> DataFrame:
    """``df[keep]`` plus ``value`` as column ``name``, computed once per row.

    The value goes through a one-element explode.  Catalyst cannot push a
    filter below a generator, so later steps and the validity filter all read
    the bound column instead of re-evaluating the expression inline (a filter
    pushed through a projection would otherwise copy the expression into
    every place that uses it).
    """
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def bind_fields_once(df: DataFrame, keep: list[str], fields: Column) -> DataFrame:
    """``df[keep]`` plus the fields of struct ``fields`` as columns, computed once per row."""
    return df.select(*keep, F.inline(F.array(fields)))


def _parse(df: DataFrame, keep: list[str], text: str, split, struct) -> DataFrame:
    parts = bind_once(df, keep, split(F.col(text)), "_parts")
    return bind_fields_once(parts, keep, struct(F.col("_parts")))


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Lines with their typed behaviour fields and ``reject_reason`` alongside."""
    keep = ["source_file", "line_no", "value"]
    typed = _parse(lines, keep, "value", behavior_fields.split_line, behavior_fields.behavior_struct)
    return typed.select(
        *keep, "user_id", "item_id", "category_id", "behavior",
        behavior_fields.behavior_ts().alias("ts"),
        behavior_fields.behavior_reason(F.col("value")).alias("reject_reason"),
    )


def _keep_valid(parsed: DataFrame, on_error: str, what: str, where: Column) -> DataFrame:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    valid = F.col("reject_reason").isNull()
    if on_error == "drop":
        return parsed.where(valid)
    message = F.concat(F.lit(f"invalid {what} at "), where, F.lit(": "), F.col("reject_reason"))
    return parsed.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))


def _line_position() -> Column:
    return F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))


def _topic_position() -> Column:
    return F.concat(
        F.col("topic"), F.lit("["), F.col("partition").cast("string"), F.lit("]@"),
        F.col("offset").cast("string"),
    )


def behavior_events(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed behaviour events (source_file, line_no, user_id, item_id, category_id, behavior, ts).

    One row per valid line, repeated lines included.
    """
    parsed = _keep_valid(parse_behavior_lines(lines), on_error, "behaviour line", _line_position())
    return parsed.select("source_file", "line_no", *BEHAVIOR_EVENT_COLUMNS)


def behavior_rejects(lines: DataFrame) -> DataFrame:
    """Invalid behaviour lines (source_file, line_no, value, reason), value exactly as stored."""
    return (
        parse_behavior_lines(lines)
        .where(F.col("reject_reason").isNotNull())
        .select("source_file", "line_no", "value", F.col("reject_reason").alias("reason"))
    )


def parse_access_log_lines(lines: DataFrame) -> DataFrame:
    """Lines with their typed request fields and ``reject_reason`` alongside."""
    keep = ["source_file", "line_no", "value"]
    typed = _parse(lines, keep, "value", log_fields.split_line, log_fields.access_log_struct)
    return typed.select(
        *keep, *REQUEST_COLUMNS, log_fields.access_log_reason(F.col("value")).alias("reject_reason")
    )


def access_log_events(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed requests (source_file, line_no, ip, user_id, ts, method, url), one per valid line."""
    parsed = _keep_valid(parse_access_log_lines(lines), on_error, "access-log line", _line_position())
    return parsed.select("source_file", "line_no", *REQUEST_COLUMNS)


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Invalid access-log lines (source_file, line_no, value, reason)."""
    return (
        parse_access_log_lines(lines)
        .where(F.col("reject_reason").isNotNull())
        .select("source_file", "line_no", "value", F.col("reject_reason").alias("reason"))
    )


def parse_behavior_records(records: DataFrame) -> DataFrame:
    """Topic records with typed behaviour fields and ``reject_reason``.

    A record is valid when its value is present, is UTF-8 and decodes to a
    valid behaviour line.
    """
    keep = ["topic", "partition", "offset", "timestamp", "value"]
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    decoded = bind_once(records, keep, text, "_text")
    typed = _parse(decoded, keep + ["_text"], "_text", behavior_fields.split_line, behavior_fields.behavior_struct)
    reason = (
        F.when(F.col("value").isNull(), F.lit("value is missing"))
        .when(F.col("_text").isNull(), F.lit("value is not UTF-8"))
        .otherwise(behavior_fields.behavior_reason(F.col("_text")))
    )
    return typed.select(
        *keep, "user_id", "item_id", "category_id", "behavior",
        behavior_fields.behavior_ts().alias("ts"), reason.alias("reject_reason"),
    )


def behavior_topic_events(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed behaviour events from topic records (partition, offset, five typed fields).

    A message sent twice is two rows; each is identified by partition and offset.
    """
    parsed = _keep_valid(parse_behavior_records(records), on_error, "topic message", _topic_position())
    return parsed.select("partition", "offset", *BEHAVIOR_EVENT_COLUMNS)


def timely_topic_events(records: DataFrame, oldest: str = "30 days") -> DataFrame:
    """Valid topic events whose time can be true: not after the message was sent, nor longer before than ``oldest``.

    Wild event times would move a stream's watermark past all that is still to come.
    """
    ts, sent = F.col("ts"), F.col("timestamp")
    timely = parse_behavior_records(records).where(F.col("reject_reason").isNull() & (ts <= sent))
    return timely.where(ts >= sent - F.expr(f"INTERVAL {oldest}")).select("partition", "offset", *BEHAVIOR_EVENT_COLUMNS)


def behavior_topic_rejects(records: DataFrame) -> DataFrame:
    """Invalid topic records (partition, offset, value bytes as stored, reason)."""
    return (
        parse_behavior_records(records)
        .where(F.col("reject_reason").isNotNull())
        .select("partition", "offset", "value", F.col("reject_reason").alias("reason"))
    )
