"""Streaming sources and the idempotent per-batch sink used by upserting streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quire.sources.tables import SCHEMAS


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
EMPTY_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a store.

    De-duplication and upsert state grows with the number of keys seen; the
    default store keeps all of it on the JVM heap.  The choice is recorded in
    a query's checkpoint, so it only applies to queries started afresh.  Each
    batch stores only what it changed: copying every partition's whole state
    takes most of a batch's time.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
        if spark.conf.get(CHANGELOG_KEY, None) is None:
            spark.conf.set(CHANGELOG_KEY, "true")


@contextmanager
def no_empty_batches(spark: SparkSession) -> Iterator[None]:
    """Queries started inside run no batch without input, which would only drop old state; the next batch drops it."""
    before = spark.conf.get(EMPTY_BATCHES_KEY)
    spark.conf.set(EMPTY_BATCHES_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(EMPTY_BATCHES_KEY, before)


def table_stream(spark: SparkSession, source_dir: str, table: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``table`` in ``source_dir`` as a stream, with the declared schema.

    The table is ``<table>.parquet``, one file or a folder of files, or all
    files and folders whose name fits the pattern ``files``.  New files arrive
    as new micro-batches.
    """
    prefer_disk_state(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder; a pattern, even of one name, may also stand for a file.
    return reader.parquet(f"{source_dir.rstrip('/')}/{files or f'{{{table}}}.parquet'}")


def write_batch_log(log: str, key: str, compact_every: int = 100):
    """foreachBatch writer for upserting streams.

    Each micro-batch's changed rows go to ``<log>/batch=<id>/kind=delta``.
    Every ``compact_every`` batches the whole current table (the newest row
    per ``key``) is written instead, as ``kind=full``; readers then skip every
    older folder by partition pruning, so reads stay proportional to the
    current table.  A replayed batch has the same id and rewrites the same
    content, so the log never holds a batch twice.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = df.sparkSession
            before = latest_from_log(spark, log, key, None, below=batch_id, with_batch=True)
            if before is not None:
                now = df.withColumn("batch", F.lit(batch_id))
                merged = before.select(*now.columns).unionByName(now)
                cols = [c for c in df.columns if c != key]
                df = merged.groupBy(key).agg(F.max_by(F.struct(*cols), "batch").alias("_row")).select(key, "_row.*")
                df.write.mode("overwrite").parquet(f"{log}/batch={batch_id}/kind=full")
                return
        df.write.mode("overwrite").parquet(f"{log}/batch={batch_id}/kind=delta")

    return write


def latest_from_log(spark: SparkSession, log: str, key: str, schema: str | None,
                    below: int | None = None, with_batch: bool = False) -> DataFrame | None:
    """Current value per ``key`` from a batch log: the row of the most recent batch,
    reading only from the newest full snapshot on (and only batches under ``below``)."""
    try:
        rows = spark.read.parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], schema) if schema else None
    if below is not None:
        rows = rows.where(F.col("batch") < below)
    full = rows.where(F.col("kind") == "full").agg(F.max("batch")).first()[0]
    rows = rows.where(F.col("batch") >= (full or 0)).drop("kind")  # a literal, so older folders are never listed
    cols = [c for c in rows.columns if c not in (key, "batch")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols, "batch"), "batch").alias("_row")).select(key, "_row.*")
    return latest if with_batch else latest.drop("batch")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
