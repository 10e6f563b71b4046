"""A board of what every driver is doing, kept current while ride events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans.rides import RIDE_EVENTS, normalised_name
from quire.session import run_dir
from quire.streaming.sources import latest_from_log, run_to_end, table_stream, write_batch_log

STREAM_DRIVER_STATUS_SQL = """
WITH e AS (SELECT DISTINCT driver_id, ride_id, created_at,
                  replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS name
           FROM ride_events WHERE driver_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY created_at DESC, ride_id DESC) AS n FROM e
      WHERE name IN ('ride_requested','ride_accepted','ride_boarded','ride_finished','ride_not_accepted','ride_cancelled'))
SELECT driver_id, CASE name WHEN 'ride_accepted' THEN 'on the way' WHEN 'ride_boarded' THEN 'on a ride' ELSE 'free' END AS status,
       ride_id, created_at AS since FROM r WHERE n = 1
"""

LATEST_SCHEMA = "driver_id long, latest struct<since: timestamp_ntz, ride_id: long, name: string>"


def latest_events(events: DataFrame) -> DataFrame:
    """Each driver's newest known event.  A maximum, so late and repeated events never bring back an older one."""
    known = events.where(F.col("driver_id").isNotNull()).withColumn("name", normalised_name(F.col("event_name"))).where(
        F.col("name").isin(RIDE_EVENTS))
    return known.groupBy("driver_id").agg(F.max(F.struct(F.col("created_at").alias("since"), "ride_id", "name")).alias("latest"))


def start_driver_board(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 100) -> StreamingQuery:
    """Upsert the newest event of every driver whom a batch names into ``sink``; the state is one row a driver."""
    writer = (latest_events(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch_log(f"{sink}/log", "driver_id", compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_driver_board(spark: SparkSession, sink: str) -> DataFrame:
    """(driver_id, status, ride_id, since): drivers are free, on the way to a passenger, or on a ride."""
    name = F.col("latest.name")
    status = F.when(name == "ride_accepted", "on the way").when(name == "ride_boarded", "on a ride").otherwise("free")
    return latest_from_log(spark, f"{sink}/log", "driver_id", LATEST_SCHEMA).select(
        "driver_id", status.alias("status"), "latest.ride_id", "latest.since")


def stream_driver_status(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the board's stream over the event log in ``data_dir`` and return the board at its end."""
    base = work or run_dir(spark, "stream_driver_status")
    run_to_end(start_driver_board(table_stream(spark, data_dir, "ride_events"), f"{base}/sink", f"{base}/checkpoint"))
    return read_driver_board(spark, f"{base}/sink")
