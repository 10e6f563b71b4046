"""Lookups that must find one row at most, as a scalar subquery does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(df: DataFrame, key: str, table: DataFrame, table_key: str, columns: dict[str, str], name: str) -> DataFrame:
    """Add ``columns`` (new name: column of ``table``) from the one row whose ``table_key`` equals ``key``.

    No such row gives NULLs.  A key that is looked up and names two or more rows
    stops the job with an error that gives ``name`` and the key; repeated keys
    that nothing asks for do no harm.
    """
    fields = F.struct(*[F.col(c).alias(n) for n, c in columns.items()])
    found = table.groupBy(F.col(table_key).alias("_key")).agg(F.first(fields).alias("_found"), F.count(F.lit(1)).alias("_rows"))
    message = F.concat(F.lit(f"{name} "), F.col("_key").cast("string"), F.lit(" names more than one row"))
    single = F.when(F.coalesce("_rows", F.lit(1)) > 1, F.raise_error(message).cast("boolean")).otherwise(True)
    return df.join(found, F.col(key) == F.col("_key"), "left").where(single).select(
        *df.columns, *[F.col(f"_found.{n}").alias(n) for n in columns])
