"""Session-level helpers: where jobs may write, and runtime tuning.

Jobs never write to a machine-local temporary folder.  Scratch output and
lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``; only when that is unset (a laptop or a test) do we
pick a folder under the warehouse directory and register it.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 500_000  # rows of a table that one task sorts or groups at a time


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering one only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_quire_work"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then read only the columns they need, and losing the executors
    that computed the rows does not bring the computation back.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Deal rows by ``keys`` over enough tasks for their number.

    Left to itself, Spark merges small partitions until about one per core is
    left, so the memory of a task grows with the table.  Here a task gets about
    ``TASK_ROWS`` rows at most, however large the table is.  ``rows`` is their
    rough number where counting would compute ``df``; for a stored table the
    count reads only file footers.
    """
    spark = df.sparkSession
    rows = df.count() if rows is None else rows
    if rows <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    tasks = max(math.ceil(rows / TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with an eager reliable checkpoint to the shared checkpoint folder.

    The rows are computed once and written by a single job; the copy lives on
    shared storage, so it survives the loss of the executors that made it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
