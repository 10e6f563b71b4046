"""Ride requests that nobody answered in time, kept up to date while events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.plans.rides import RIDE_EVENTS, normalised_name
from quire.session import run_dir
from quire.streaming.sources import latest_from_log, run_to_end, table_stream, write_batch_log

REQUEST = RIDE_EVENTS[0]
WAITING_SCHEMA = ("ride_id long, request struct<requested_at: timestamp_ntz, passenger_id: long>, "
                  "answers array<timestamp_ntz>, newest timestamp_ntz")

STREAM_WAITING_RIDE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ride_id, passenger_id, created_at,
                  replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS name FROM ride_events),
q AS (SELECT ride_id, min(created_at) AS requested_at, arg_min(passenger_id, created_at) AS passenger_id
      FROM e WHERE name = 'ride_requested' GROUP BY 1),
a AS (SELECT q.ride_id, q.passenger_id, q.requested_at, min(e.created_at) AS answered_at
      FROM q LEFT JOIN e ON e.ride_id = q.ride_id AND e.created_at > q.requested_at
        AND e.name IN ('ride_accepted','ride_boarded','ride_finished','ride_not_accepted','ride_cancelled')
      GROUP BY ALL)
SELECT ride_id, passenger_id, requested_at, answered_at,
       (epoch_us(answered_at) - epoch_us(requested_at)) // 1000000 AS waited_seconds
FROM a WHERE coalesce(answered_at, (SELECT max(created_at) FROM ride_events)) > requested_at + INTERVAL 10 MINUTE
"""


def waiting_parts(events: DataFrame) -> DataFrame:
    """Per ride, what an alert is decided from, whatever the order of arrival.

    All times of answers are kept (a ride has a handful), because a late event
    may move the request to an earlier time and make another answer the first.
    """
    name, at = normalised_name(F.col("event_name")), F.col("created_at")
    request = F.struct(at.alias("requested_at"), "passenger_id")
    return events.groupBy("ride_id").agg(
        F.min(F.when(name == REQUEST, request)).alias("request"),
        F.collect_set(F.when(name.isin(RIDE_EVENTS[1:]), at)).alias("answers"), F.max(at).alias("newest"))


def alerts(parts: DataFrame, minutes: int) -> DataFrame:
    """Requests that waited, or still wait at the newest event, longer than ``minutes``."""
    now = parts.agg(F.max("newest").alias("now"))
    rides = parts.where(F.col("request").isNotNull()).select("ride_id", "request.*", "answers")
    answered = F.array_min(F.filter("answers", lambda x: x > F.col("requested_at")))
    rides = rides.withColumn("answered_at", answered).crossJoin(F.broadcast(now))
    late = F.coalesce("answered_at", "now") > F.col("requested_at") + F.make_dt_interval(mins=F.lit(minutes))
    return rides.where(late).select("ride_id", "passenger_id", "requested_at", "answered_at",
                                    F.expr("timestampdiff(SECOND, requested_at, answered_at)").alias("waited_seconds"))


def start_waiting_alerts(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                         compact_every: int = 100) -> StreamingQuery:
    """Upsert the parts of every ride that an event touches into ``sink``."""
    writer = (waiting_parts(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch_log(f"{sink}/log", "ride_id", compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_waiting_alerts(spark: SparkSession, sink: str, minutes: int = 10) -> DataFrame:
    """The alerts in force: a late answer withdraws its ride's alert."""
    return alerts(latest_from_log(spark, f"{sink}/log", "ride_id", WAITING_SCHEMA), minutes)


def stream_waiting_ride_alerts(spark: SparkSession, data_dir: str, minutes: int = 10, work: str | None = None) -> DataFrame:
    """Run the alert stream over the event log in ``data_dir`` and return the alerts in force at its end."""
    base = work or run_dir(spark, "stream_waiting_ride_alerts")
    run_to_end(start_waiting_alerts(table_stream(spark, data_dir, "ride_events"), f"{base}/sink", f"{base}/checkpoint"))
    return read_waiting_alerts(spark, f"{base}/sink", minutes)
