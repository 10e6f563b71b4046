"""Number cleaning and report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_integer(text: Column, fallback: Column | int | None = None) -> Column:
    """Read text as a decimal number and floor it to a 32-bit integer.

    NULL text stays NULL.  Text that is not a number, or whose floor does not
    fit an ``int``, gives ``fallback``.  White space around the number is
    allowed, and so is an exponent (``2.5e1`` reads as 25), as in SQL's
    numeric text input.
    """
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback).cast("int")
    # A digit that stands for all beyond the 27th place keeps rounding from reaching the next integer.
    short = F.regexp_replace(F.trim(text), r"(\.\d{27})\d*[1-9]\d*", "$11")
    number = short.try_cast("decimal(38,28)")
    as_int = F.floor(number).try_cast("int")
    return F.when(text.isNotNull(), F.coalesce(as_int, fb))


def money(amount: Column, sign: str = "$") -> Column:
    """Amount rounded half up to cents, with comma thousands separators and a
    leading currency sign: 1234.5 gives ``$1,234.50``.  NULL stays NULL."""
    return F.concat(F.lit(sign), F.format_number(F.round(amount, 2), 2))


def exact_bucket(position: Column, n: int, total: Column) -> Column:
    """Bucket ``((position - 1) * n) div total + 1`` in exact integer arithmetic."""
    return F.call_function("div", ((position - 1) * n).cast("long"), total.cast("long")).cast("int") + 1


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (``20 / 3`` is 6, not 6.67)."""
    return F.when(b != 0, F.call_function("div", a.cast("long"), b.cast("long")))


def to_int_rounded(x: Column) -> Column:
    """Decimal to integer rounding half away from zero (234.567 gives 235); a plain
    cast would truncate to 234."""
    return F.round(x, 0).cast("int")
