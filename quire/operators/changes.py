"""Table changes as pure functions from one snapshot to the next.

Parquet has no UPDATE or DELETE.  Each operator returns the next snapshot;
the caller writes it to a new path (never over a path still being read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.ordered import row_numbers


def update_where(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """SET columns on rows where ``where`` is TRUE (all rows when None).

    Every new value is computed from the old row, as in one UPDATE statement;
    a NULL predicate leaves the row unchanged.
    """
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.withColumns({
        name: F.when(cond, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in assignments.items()
    })


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows whose predicate is TRUE; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(where, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a nullable column if absent; existing rows read NULL.  Idempotent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill **omitted** columns with their defaults; an explicit NULL stays NULL."""
    missing = {k: v for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_serial_ids(existing: DataFrame, new: DataFrame, id_col: str,
                      order: list[tuple[str, bool]]) -> DataFrame:
    """Give ``new`` rows consecutive ids after the largest id in ``existing``, in ``order``.

    The order must be total; positions come from the distributed ordered
    scan, so ids are repeatable and gap-free (unlike monotonically_increasing_id).
    """
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_start"))
    numbered = row_numbers(new, order, "_pos")
    return numbered.crossJoin(F.broadcast(start)).select(
        (F.col("_start") + F.col("_pos")).alias(id_col), *[c for c in new.columns if c != id_col])
