"""Sort keys: text read as numbers or dates, and business orders from a label list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_number(text: Column) -> Column:
    """Sort key reading text as a decimal number; text that is not a number sorts last (NULL)."""
    return F.trim(text).try_cast("decimal(38,10)")


def as_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Sort key reading text as a date in ``fmt``; unreadable text gives NULL."""
    return F.try_to_timestamp(text, F.lit(fmt)).cast("date")


def label_order(c: Column, labels: Sequence[str]) -> Column:
    """Position of ``c`` in a business order (1-based); unknown labels sort after all known ones."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(labels) + 1))
