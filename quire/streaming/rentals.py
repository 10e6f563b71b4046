"""Rental change feed read as a stream: current rental table and overdue log.

Both survive a stop and restart through their checkpoint: offsets say which
files were read, the state store holds what has been seen, and the sinks
are exactly-once (file sink log, or per-batch folders overwritten on replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans.rentals import RENTAL_COLUMNS, overdue_rows
from quire.session import run_dir
from quire.sources.tables import SCHEMAS, Tables
from quire.streaming.sources import latest_from_log, run_to_end, table_stream, write_batch_log


def start_rental_state(changes: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 100) -> StreamingQuery:
    """Keep the latest change per rental in the state store and upsert changed rentals into ``sink``.

    The aggregation is ``max_by(row, changed_at)``: a change older than the
    stored one never wins, and a resent change alters nothing.  Every
    ``compact_every`` micro-batches the sink gets a full snapshot.
    """
    cols = [c for c in RENTAL_COLUMNS if c != "rental_id"]
    latest = changes.groupBy("rental_id").agg(F.max_by(F.struct(*cols), "changed_at").alias("_row")).select(
        "rental_id", "_row.*")
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch_log(f"{sink}/log", "rental_id", compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rental_state(spark: SparkSession, sink: str) -> DataFrame:
    """The current rental table kept by ``start_rental_state``."""
    return latest_from_log(spark, f"{sink}/log", "rental_id", SCHEMAS["rentals"]).select(*RENTAL_COLUMNS)


def stream_rental_state(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the rental-state stream over the rental feed in ``data_dir`` and return the current table."""
    base = work or run_dir(spark, "stream_rental_state")
    run_to_end(start_rental_state(table_stream(spark, data_dir, "rentals"), f"{base}/sink", f"{base}/checkpoint"))
    return read_rental_state(spark, f"{base}/sink")


def start_overdue_audit(changes: DataFrame, films: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append overdue returns to the Parquet log at ``sink`` as changes arrive.

    ``films`` is a static snapshot joined to each micro-batch.  Resent
    changes are dropped by streaming de-duplication on (rental_id,
    changed_at); only overdue keys are kept in state.
    """
    rows = overdue_rows(changes, films)
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_overdue_audit(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the overdue-log stream over the rental feed in ``data_dir`` and return the log."""
    base = work or run_dir(spark, "stream_overdue_audit")
    films = Tables(spark, data_dir).films
    run_to_end(start_overdue_audit(table_stream(spark, data_dir, "rentals"), films, f"{base}/sink",
                                   f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/sink")
