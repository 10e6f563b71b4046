"""Build small typed tables in a folder, so jobs that read a folder can run on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from quire.sources.tables import SCHEMAS


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every declared table into ``folder``: the given rows, or none.

    Each table is one Parquet file named ``<table>.parquet`` as the jobs expect.
    """
    os.makedirs(folder, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), ddl).coalesce(1)
        tmp = os.path.join(folder, f"_{name}")
        df.write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
