"""Generated rows: number and date series, gap filling, dense histograms.

Series are generated by ``range`` and ``sequence``; the span comes from a
one-row aggregate, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def number_series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """Integers lo..hi inclusive; empty when lo > hi."""
    return spark.range(lo, hi + 1).select(F.col("id").alias(name))


def date_series(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; empty when start > end
    (``sequence`` would count down)."""
    span = spark.range(1).select(F.lit(start).cast("date").alias("a"), F.lit(end).cast("date").alias("b"))
    days = F.when(F.col("a") <= F.col("b"), F.sequence("a", "b", F.expr("INTERVAL 1 DAY")))
    return span.select(F.explode(days).alias(name))


def fill_date_gaps(df: DataFrame, date_col: str) -> DataFrame:
    """A row for every date between the smallest and largest ``date_col``;
    other columns are NULL on added dates.  ``df`` has one row per date."""
    bounds = df.agg(F.min(date_col).alias("a"), F.max(date_col).alias("b")).where(F.col("a").isNotNull())
    spine = bounds.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    return spine.join(df, date_col, "left")


def dense_histogram(df: DataFrame, key: str, step: int, count_name: str = "count") -> DataFrame:
    """Counts per ``key`` value from the smallest to the largest present, in
    steps of ``step``, with 0 for values that have no row."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    bounds = counts.agg(F.min(key).alias("a"), F.max(key).alias("b")).where(F.col("a").isNotNull())
    spine = bounds.select(F.explode(F.sequence("a", "b", F.lit(step).cast(counts.schema[key].dataType))).alias(key))
    return spine.join(counts, key, "left").select(key, F.coalesce(count_name, F.lit(0)).alias(count_name))
