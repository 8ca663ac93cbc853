"""Typed reading of text values (change-capture row images hold every value as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.times import format_wall_clock, parse_wall_clock


def strip_ws(text: Column) -> Column:
    """Trim white space of any kind (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def text_to_bigint(text: Column) -> Column:
    """Trimmed integer text as BIGINT; anything else is NULL."""
    return strip_ws(text).try_cast("bigint")


def text_to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Numeric text rounded half up to ``scale`` places; unreadable or too large is NULL."""
    wide = text.try_cast(T.DecimalType(38, 18))
    return wide.try_cast(T.DecimalType(precision, scale))


def text_to_type(text: Column, dtype: T.DataType) -> Column:
    """Read a text value as ``dtype`` (integers, decimals, wall-clock times, strings)."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DecimalType):
        return text_to_decimal(text, dtype.precision, dtype.scale)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        parsed = parse_wall_clock(text)
        return parsed if isinstance(dtype, T.TimestampNTZType) else parsed.cast(dtype)
    if isinstance(dtype, T.DateType):
        return text.try_cast(dtype)
    return text.try_cast(dtype)


def value_to_text(value: Column, dtype: T.DataType) -> Column:
    """Render a typed value as text: decimals keep their scale, times as yyyy-MM-dd HH:mm:ss."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return format_wall_clock(value)
    return value.cast("string")


def sortable_text(number: Column) -> Column:
    """A 64-bit number as 20 digits that sort as the numbers do."""
    return F.lpad((number.cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")).cast("decimal(20,0)").cast("string"), 20, "0")
