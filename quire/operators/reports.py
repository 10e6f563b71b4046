"""Report building blocks: frequency tables, modes, labelled subtotals, fixed pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequencies(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def modes(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """All most frequent non-NULL values with their count (``mode()`` returns only one)."""
    freq = frequencies(df.where(F.col(col).isNotNull()), col, count_name)
    top = freq.agg(F.max(count_name).alias("_top"))
    return freq.join(F.broadcast(top), F.col(count_name) == F.col("_top")).select(col, count_name)


def pivot_sums(df: DataFrame, row_keys: Sequence[str], value: str,
               cells: dict[str, Column], cast: str | None = None) -> DataFrame:
    """Fixed crosstab: one ``sum(value)`` column per named condition; empty cells are NULL."""
    aggs = []
    for name, cond in cells.items():
        e = F.sum(F.when(cond, F.col(value)))
        aggs.append((e.cast(cast) if cast else e).alias(name))
    return df.groupBy(*row_keys).agg(*aggs)


def union_summaries(*summaries: DataFrame) -> DataFrame:
    """Stack summaries of different grain, padding missing key columns with NULL and
    removing duplicate rows (SQL UNION).  Give each input its own level marker column.

    One ``rollup`` computes the same levels in a single pass; this form stacks
    summaries that were computed separately.
    """
    from functools import reduce

    cols: list[str] = []
    for s in summaries:
        cols += [c for c in s.columns if c not in cols]
    padded = [s.select(*[F.col(c) if c in s.columns else F.lit(None).alias(c) for c in cols]) for s in summaries]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), padded).distinct()
