"""Data-quality checks that return the violating rows instead of rejecting a write.

All rules of a table are evaluated in one scan.  Only FALSE violates a rule;
NULL passes (as a CHECK constraint does) unless the rule itself tests for NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rules: Sequence[tuple[str, str, Column]]) -> Column:
    """Array of (column_name, rule) that a row breaks; ``rules`` as for ``check_rules``."""
    hits = F.array(*[
        F.when(F.coalesce(cond, F.lit(True)) == F.lit(False),
               F.struct(F.lit(col).alias("column_name"), F.lit(name).alias("rule")))
        for col, name, cond in rules
    ])
    return F.filter(hits, lambda h: h.isNotNull())


def check_rules(df: DataFrame, id_col: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One row (id, column_name, rule) per row and rule it breaks.

    ``rules`` holds (column_name, rule_name, condition that must hold).
    """
    return df.select(F.col(id_col).alias(id_col), F.explode(broken_rules(rules)).alias("_h")).select(
        id_col, "_h.column_name", "_h.rule")


def check_not_null(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """NOT NULL: rows with a NULL in any of ``cols``."""
    return check_rules(df, id_col, [(c, "not_null", F.col(c).isNotNull()) for c in cols])


def check_unique(df: DataFrame, cols: Sequence[str], primary: bool = False) -> DataFrame:
    """Key values held by more than one row.  A unique key lets NULLs repeat;
    a primary key allows no NULL, so NULL keys are reported as well."""
    keyed = df if primary else df.dropna(subset=list(cols))
    dup = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    if primary:
        nulls = df.where(" OR ".join(f"`{c}` IS NULL" for c in cols)).groupBy(*cols).agg(
            F.count(F.lit(1)).alias("rows"))
        dup = dup.unionByName(nulls).distinct()
    return dup


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key names no parent row (NULL keys pass)."""
    keys = parent.select(F.col(parent_col).alias("_pk"))
    return child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_pk"), "left_anti")


def check_enum(df: DataFrame, col: str, labels: Sequence[str], ordinal: str = "ordinal") -> DataFrame:
    """Adds the 1-based position of ``col`` among ``labels`` (NULL when unknown)."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col))
    return df.withColumn(ordinal, F.when(pos > 0, pos.cast("int")))
