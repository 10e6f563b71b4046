"""Named views: every table, and the derived relations the jobs share, as temp views.

Views are functions returning DataFrames; registering them lets SQL users
query the same plans.  Register again after a base table's snapshot changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.sources.tables import SCHEMAS, read_table


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each declared table in ``data_dir`` as a temp view named after it."""
    for name in SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(SCHEMAS)


def register(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Create or replace the temp view ``name`` over ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def drop(spark: SparkSession, name: str) -> bool:
    return spark.catalog.dropTempView(name)
