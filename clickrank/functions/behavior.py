"""Read one comma-separated behaviour line into typed fields.

A behaviour line is ``user_id,item_id,category_id,behavior,ts``:

- it is split at every comma and must have at least five fields; later fields
  are ignored;
- the three ids and ``ts`` are an optional sign and ASCII digits, with no
  spaces, quotes or decimals; ``user_id`` and ``item_id`` fit 64 bits,
  ``category_id`` 32 bits;
- ``ts`` is UTC epoch seconds and must also fit 64 bits as microseconds, so that
  it is a representable timestamp;
- ``behavior`` is any text, kept byte for byte, empty allowed.

Every field is checked, including fields no later step uses.

Parsing is split in two steps so that each piece of work runs once per line:
``behavior_struct`` reads the split fields into typed values (one struct),
and ``behavior_reason`` names the first failed check from those values with
cheap null tests.  See ``clickrank.operators.ingest`` for how they are bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions.numbers import INTEGER_TEXT, strict_int, strict_long

# Largest whole number of seconds whose value in microseconds fits a signed 64-bit long.
MAX_EPOCH_SECONDS = 9_223_372_036_854

# Behaviour that marks a page view; compared exactly, case and spaces included.
PAGE_VIEW = "pv"

SEPARATOR = ","


def split_line(value: Column) -> Column:
    """The fields of a line, split at every comma; trailing empty fields are kept."""
    return F.split(value, SEPARATOR, -1)


def behavior_struct(parts: Column) -> Column:
    """Typed fields of a split line, null where a field is invalid.

    Fields: user_id, item_id, category_id, behavior, ts_seconds, plus
    n_fields and ts_is_integer, which ``behavior_reason`` needs.
    """
    ts_text = F.get(parts, 4)
    return F.struct(
        strict_long(F.get(parts, 0)).alias("user_id"),
        strict_long(F.get(parts, 1)).alias("item_id"),
        strict_int(F.get(parts, 2)).alias("category_id"),
        F.get(parts, 3).alias("behavior"),
        strict_long(ts_text).alias("ts_seconds"),
        F.size(parts).alias("n_fields"),
        ts_text.rlike(INTEGER_TEXT).alias("ts_is_integer"),
    )


def ts_in_range() -> Column:
    return F.col("ts_seconds").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def behavior_reason(value: Column) -> Column:
    """Why a line is invalid, from the columns of ``behavior_struct``; null for a valid line."""
    return (
        F.when(value.isNull(), F.lit("line is missing"))
        .when(value == "", F.lit("empty line"))
        .when(F.col("n_fields") < 5, F.lit("fewer than five comma-separated fields"))
        .when(F.col("user_id").isNull(), F.lit("user_id is not a 64-bit integer"))
        .when(F.col("item_id").isNull(), F.lit("item_id is not a 64-bit integer"))
        .when(F.col("category_id").isNull(), F.lit("category_id is not a 32-bit integer"))
        .when(~F.col("ts_is_integer"), F.lit("ts is not an integer"))
        .when(F.col("ts_seconds").isNull() | ~ts_in_range(), F.lit("ts is out of range"))
    )


def behavior_ts() -> Column:
    """Event time of a valid line, from the ``ts_seconds`` column."""
    return F.timestamp_seconds(F.when(ts_in_range(), F.col("ts_seconds")))
