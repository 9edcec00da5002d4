"""Numeric helpers: rounding, integer casts and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def round_to(x: Column, n: int) -> Column:
    """Round half away from zero at ``n`` decimals, as ``round(x * 10^n) / 10^n``.

    Scaling first keeps the result equal to the binary value that other
    engines compute; Spark's decimal-based ``round(x, n)`` would round
    ``1.005`` up where a binary rounding gives ``1.0``.
    """
    scale = F.lit(float(10**n))
    return F.round(x * scale) / scale


def round_to_int(x: Column) -> Column:
    """Round a floating value to the nearest integer, halves to even, then cast.

    The cast is strict under ANSI mode, so NaN or an out-of-range value fails
    the job instead of turning into null.
    """
    return F.rint(x).cast("int")


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN when the column is floating."""
    c = F.col(column)
    if is_floating(df.schema[column].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def shortest_double_text(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double, with at least
    one digit after the point: 15.0 -> '15.0', 3.03 -> '3.03'.

    Spark's cast to string already prints the shortest round-trip digits, but
    switches to scientific notation outside [1e-3, 1e7); those are rewritten
    as plain decimals through a decimal cast.
    """
    text = x.cast("string")
    # Below 1e20 the decimal form holds every digit of the shortest text;
    # doubles that large are whole numbers, printed without exponent.
    as_decimal = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    plain = F.when(F.abs(x) < F.lit(1e20), as_decimal).otherwise(F.concat(F.format_string("%.0f", x), F.lit(".0")))
    return F.when(x.isNull(), F.lit(None)).when(
        F.isnan(x) | F.lower(text).contains("infinity"), text
    ).when(text.contains("E"), plain).otherwise(text)
