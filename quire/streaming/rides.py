"""Ride event log read as a stream: validated ingestion and ride outcomes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans.rides import EVENT_KEY, judged, outcome_of, outcome_parts, unlogged
from quire.session import TASK_ROWS, run_dir
from quire.sources.tables import Tables, read_or_none
from quire.sources.writers import append
from quire.streaming.sources import latest_from_log, no_empty_batches, run_to_end, table_stream, write_batch_log

EVENT_LOG_COLUMNS = ["ride_id", "passenger_id", "driver_id", "event_name", "event_ordinal", "created_at",
                     "valid", "reason"]
EVENT_LOG_SCHEMA = ("ride_id long, passenger_id long, driver_id long, event_name string, event_ordinal int, "
                    "created_at timestamp_ntz, reason string, valid boolean, month int")
REMEMBERED = "2 days"  # how long the stream's state keeps an event's key after its arrival
RECENT = "INTERVAL 1 DAY"  # age up to which that state is trusted; the rest allows for clocks that differ
OUTCOME_PARTS_SCHEMA = (
    "ride_id bigint, passenger_id bigint, driver_id bigint, requested_at timestamp_ntz, "
    "ride_finished boolean, ride_not_accepted boolean, ride_cancelled boolean, ride_accepted boolean"
)


def _append_new(sink: str):
    """foreachBatch writer that looks up older events in the months of the log they belong to.

    The first batch after a start may repeat one that was written before a
    failure, so all of its events are looked up.  Each task writes a narrow range
    of months, so a batch adds few files however many months it spans.
    """
    first = True

    def write(batch: DataFrame, _: int) -> None:
        nonlocal first
        at = F.col("created_at")
        rows = batch.withColumn("month", F.coalesce(F.year(at) * 100 + F.month(at), F.lit(0))).persist()
        log = read_or_none(batch.sparkSession, sink)
        new = rows
        if log is not None:
            old = F.lit(first) | at.isNull() | (at < F.localtimestamp() - F.expr(RECENT))
            months = [r[0] for r in rows.where(old).select("month").distinct().collect()]
            new = unlogged(rows, log.where(F.col("month").isin(months))) if months else rows
        tasks = max(math.ceil(rows.count() / TASK_ROWS), 1)
        append(new.repartitionByRange(tasks, "valid", "month", *EVENT_KEY), sink, ["valid", "month"])
        rows.unpersist()
        first = False

    return write


def start_ride_ingest(events: DataFrame, riders: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Validate events as they arrive and append them to the event log, partitioned by validity and month.

    However late an event arrives, it is kept, and a copy of it adds no row:
    the stream's state holds the keys that arrived in the last days, and older
    events are looked up in the log, so the state stops growing.  ``riders`` is
    a static snapshot.
    """
    arriving = events.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", REMEMBERED)
    rows = judged(arriving.dropDuplicatesWithinWatermark(EVENT_KEY), riders)
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(_append_new(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with no_empty_batches(events.sparkSession):
        return writer.start()


def read_event_log(spark: SparkSession, sink: str) -> DataFrame:
    log = spark.read.schema(EVENT_LOG_SCHEMA).parquet(sink)
    return log.select(*[F.col(c).cast("boolean").alias(c) if c == "valid" else F.col(c) for c in EVENT_LOG_COLUMNS])


def stream_ride_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run ride ingestion as a stream over the event log in ``data_dir`` and return the sink's rows."""
    base = work or run_dir(spark, "stream_ride_ingest")
    riders = Tables(spark, data_dir).riders
    run_to_end(start_ride_ingest(table_stream(spark, data_dir, "ride_events"), riders, f"{base}/sink",
                                 f"{base}/checkpoint"))
    return read_event_log(spark, f"{base}/sink")


def start_ride_outcomes(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                        compact_every: int = 100) -> StreamingQuery:
    """Keep each ride's outcome parts in the state store and upsert changed rides into ``sink``.

    The parts are order-free aggregates, so a late event (days late) still
    updates its ride and a repeated event changes nothing.  Every
    ``compact_every`` micro-batches the sink gets a full snapshot.
    """
    writer = (outcome_parts(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch_log(f"{sink}/log", "ride_id", compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ride_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    return outcome_of(latest_from_log(spark, f"{sink}/log", "ride_id", OUTCOME_PARTS_SCHEMA))


def stream_ride_outcomes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the ride-outcome stream over the event log in ``data_dir`` and return current outcomes."""
    base = work or run_dir(spark, "stream_ride_outcomes")
    run_to_end(start_ride_outcomes(table_stream(spark, data_dir, "ride_events"), f"{base}/sink", f"{base}/checkpoint"))
    return read_ride_outcomes(spark, f"{base}/sink")
