"""Strict integer parsing and exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is an optional sign followed by ASCII digits, and nothing else.
# \A and \z are used instead of ^ and $ so that a trailing newline never matches.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null unless it is signed ASCII digits that fit."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as a 32-bit integer, or null unless it is signed ASCII digits that fit."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def floor_div(a: Column, b: int) -> Column:
    """``floor(a / b)`` as a bigint, for a long column and a positive constant.

    Exact for every value of 64 bits, unlike a double division.
    """
    if b <= 0:
        raise ValueError("divisor must be positive")
    return F.call_function("div", a, F.lit(b)) - F.when(a % F.lit(b) < 0, 1).otherwise(0)


def ceil_div(a: Column, b: int) -> Column:
    """``ceil(a / b)`` as a bigint, for a long column and a positive constant."""
    return -floor_div(-a, b)
