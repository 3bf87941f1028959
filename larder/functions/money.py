"""Exact decimal reading of JSON numbers.

JSON money may be an integer (``450``), a decimal (``199.99``) or a binary
float leftover (``12.525000000000002``). The number text is cast straight to a
wide decimal and rounded once, half away from zero, so no value passes through
a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,18)"


def to_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Number text as ``decimal(precision, scale)``, rounded half away from zero; null if not a number."""
    col = F.col(text) if isinstance(text, str) else text
    return F.round(col.try_cast(_WIDE), scale).try_cast(f"decimal({precision},{scale})")


def to_money(text: Column | str) -> Column:
    """Number text as ``decimal(14,2)``, the warehouse's money type."""
    return to_decimal(text, 14, 2)


def to_wide(text: Column | str) -> Column:
    """Number text as an unrounded wide decimal; null if not a number."""
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast(_WIDE)


def round_money(value: Column) -> Column:
    """Round an exact decimal once to money, half away from zero."""
    return F.round(value, 2).cast("decimal(14,2)")
