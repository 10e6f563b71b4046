"""Ride reports for the dispatch desk: staffing by hour, the complaints journal, drivers' own accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import wall_clock
from quire.functions.text import strip
from quire.plans.rides import RIDE_OUTCOMES_SQL, normalised_name, outcomes
from quire.sources.tables import Tables

DRIVER_PASSENGER_ACCOUNTS_SQL = """
WITH r AS (SELECT id, role, nullif(regexp_replace(national_id, '^\\s+|\\s+$', '', 'g'), '') AS nid FROM riders)
SELECT d.id AS driver_id, CASE WHEN count(p.id) = 1 THEN min(p.id) END AS passenger_id, count(p.id) AS matches
FROM r d LEFT JOIN r p ON p.role = 'passenger' AND p.nid = d.nid
WHERE d.role = 'driver' GROUP BY d.id
"""


def driver_passenger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's own passenger account by national id; NULL where none or several fit."""
    riders = Tables(spark, data_dir).riders.select("id", "role", strip(F.col("national_id")).alias("nid"))
    accounts = riders.where((F.col("role") == "passenger") & (F.col("nid") != "")).groupBy("nid").agg(
        F.count(F.lit(1)).alias("matches"), F.min("id").alias("passenger_id"))
    drivers = riders.where("role = 'driver'").select(F.col("id").alias("driver_id"), "nid")
    return drivers.join(accounts, "nid", "left").select(
        "driver_id", F.when(F.col("matches") == 1, F.col("passenger_id")).alias("passenger_id"),
        F.coalesce("matches", F.lit(0)).alias("matches"))


RIDE_DEMAND_BY_HOUR_SQL = f"""
WITH o AS ({RIDE_OUTCOMES_SQL}),
n AS (SELECT dayofweek(requested_at) AS weekday, hour(requested_at) AS hour, count(*) AS rides,
             count(*) FILTER (WHERE outcome = 'completed') AS completed FROM o GROUP BY 1, 2),
t AS (SELECT *, (2000 * completed + rides) // (2 * rides) AS tenths FROM n)
SELECT CAST(g.range // 24 AS INTEGER) AS weekday, CAST(g.range % 24 AS INTEGER) AS hour, coalesce(rides, 0) AS rides,
       coalesce(completed, 0) AS completed, (tenths // 10) || '.' || (tenths % 10) || '%' AS completion
FROM range(168) g LEFT JOIN t ON t.weekday = g.range // 24 AND t.hour = g.range % 24
"""


def ride_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and completion rate for all 168 hours of the week, as a table for print."""
    o = outcomes(Tables(spark, data_dir).ride_events)
    rides = o.groupBy((F.dayofweek("requested_at") - 1).alias("weekday"), F.hour("requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("outcome") == "completed").alias("completed"))
    week = spark.range(168).select(F.floor(F.col("id") / 24).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    share = F.round((F.col("completed") * 100).cast("decimal(20,0)") / F.col("rides").cast("decimal(20,0)"), 1)
    return week.join(rides, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("rides", F.lit(0)).alias("rides"),
        F.coalesce("completed", F.lit(0)).alias("completed"),
        F.concat(share.cast("decimal(4,1)").cast("string"), F.lit("%")).alias("completion"))


RIDE_EVENT_JOURNAL_SQL = """
WITH e AS (SELECT DISTINCT * FROM ride_events),
p AS (SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY ride_id ORDER BY created_at)) AS us FROM e)
SELECT ride_id, created_at, passenger_id, driver_id,
       replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS event_name,
       CAST(created_at AS DATE) AS day, CAST(hour(created_at) AS INTEGER) AS hour,
       CAST(minute(created_at) AS INTEGER) AS minute,
       CAST(epoch_us(created_at) % 60000000 / 1000000.0 AS DECIMAL(8,6)) AS second,
       CAST(us / 1000000.0 AS DECIMAL(20,6)) AS seconds_since_previous
FROM p WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def ride_event_journal(spark: SparkSession, data_dir: str, from_day: dt.date = dt.date(2024, 1, 1),
                       to_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Ride events between two days, both inclusive, with clock time and the time since the ride's previous event.

    Earlier events are read too, since the previous event may lie before
    ``from_day``; later ones are left out by the scan.
    """
    start, end = (wall_clock(dt.datetime.combine(day, dt.time())) for day in (from_day, to_day + dt.timedelta(days=1)))
    events = Tables(spark, data_dir).ride_events.where(F.col("created_at") < end)
    events = events.repartition("ride_id").dropDuplicates(["ride_id", "created_at"])
    previous = F.lag("created_at").over(Window.partitionBy("ride_id").orderBy("created_at"))
    micros = F.expr("timestampdiff(MICROSECOND, _previous, created_at)").cast("decimal(20,0)")
    return events.withColumn("_previous", previous).where(F.col("created_at") >= start).select(
        "ride_id", "created_at", "passenger_id", "driver_id", normalised_name(F.col("event_name")).alias("event_name"),
        F.to_date("created_at").alias("day"), F.hour("created_at").alias("hour"), F.minute("created_at").alias("minute"),
        F.date_part(F.lit("SECOND"), F.col("created_at")).cast("decimal(8,6)").alias("second"),
        (micros / 1_000_000).cast("decimal(20,6)").alias("seconds_since_previous"))
