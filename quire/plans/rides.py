"""Ride-hailing jobs over the raw ride event log.

Event names are normalised (trimmed, lower case, spaces to ``_``) and checked
against the known names.  A ride's outcome is a fold of its events made of
order-free aggregates (``bool_or``, ``min``, ``min_by``), so late or
repeated events give the same answer, the fold combines map-side, and a
passenger holding many rides never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import wall_clock
from quire.functions.numbers import clean_integer
from quire.functions.text import strip
from quire.operators.ordered import row_numbers
from quire.session import run_dir
from quire.sources.tables import Tables, read_or_none

# Known ride event names, in their declared order (the ordinal is the position).
RIDE_EVENTS = ["ride_requested", "ride_accepted", "ride_boarded", "ride_finished",
               "ride_not_accepted", "ride_cancelled"]
DEFAULT_SINCE = dt.datetime(2024, 1, 1)


def normalised_name(c: Column) -> Column:
    return F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_"))


def event_ordinal(name: Column) -> Column:
    pos = F.array_position(F.array(*[F.lit(n) for n in RIDE_EVENTS]), name)
    return F.when(pos > 0, pos.cast("int"))


EVENT_KEY = ["ride_id", "created_at"]  # identifies an event


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with resent copies removed."""
    return events.dropDuplicates(EVENT_KEY)


def unlogged(events: DataFrame, log: DataFrame) -> DataFrame:
    """Events that the log does not hold yet; a NULL in the key equals another."""
    held = log.select(*[F.col(c).alias(f"_{c}") for c in EVENT_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_KEY]
    return events.join(held, same, "left_anti")


def validated(events: DataFrame, riders: DataFrame) -> DataFrame:
    """Distinct events, normalised and judged."""
    return judged(distinct_events(events), riders)


def judged(events: DataFrame, riders: DataFrame) -> DataFrame:
    """Normalised, ordinal-tagged events with a validity flag and the first failing reason."""
    e = events.withColumn("event_name", normalised_name(F.col("event_name")))
    e = e.withColumn("event_ordinal", event_ordinal(F.col("event_name")))
    passengers = riders.where(F.col("role") == "passenger").select(F.col("id").alias("passenger_id"),
                                                                  F.lit(True).alias("_p"))
    drivers = riders.where(F.col("role") == "driver").select(F.col("id").alias("_driver"), F.lit(True).alias("_d"))
    # Events without a driver are dealt out by ride, or they would all meet in one task of the join.
    e = e.withColumn("_driver", F.coalesce("driver_id", -F.abs(F.hash("ride_id").cast("long")) - 1))
    j = e.join(passengers, "passenger_id", "left").join(drivers, "_driver", "left")
    reason = (
        F.when(F.col("event_ordinal").isNull(), "unknown_event")
        .when(F.col("_p").isNull(), "unknown_passenger")
        .when(F.col("driver_id").isNotNull() & F.col("_d").isNull(), "unknown_driver")
    )
    return j.select("ride_id", "passenger_id", "driver_id", "event_name", "event_ordinal", "created_at",
                    reason.isNull().alias("valid"), reason.alias("reason"))


INGEST_RIDE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ride_id, passenger_id, driver_id,
                  replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS event_name, created_at
           FROM ride_events),
o AS (SELECT e.*, CAST(nullif(list_position(['ride_requested','ride_accepted','ride_boarded','ride_finished',
                   'ride_not_accepted','ride_cancelled'], event_name), 0) AS INTEGER) AS event_ordinal,
             EXISTS (SELECT 1 FROM riders r WHERE r.id = e.passenger_id AND r.role = 'passenger') AS pok,
             e.driver_id IS NULL OR EXISTS (SELECT 1 FROM riders r WHERE r.id = e.driver_id AND r.role = 'driver') AS dok
      FROM e),
r AS (SELECT *, CASE WHEN event_ordinal IS NULL THEN 'unknown_event' WHEN NOT pok THEN 'unknown_passenger'
                     WHEN NOT dok THEN 'unknown_driver' END AS reason FROM o)
SELECT ride_id, passenger_id, driver_id, event_name, event_ordinal, created_at, reason IS NULL AS valid, reason FROM r
"""


def ingest_ride_events(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Validate, normalise and de-duplicate the raw events, and append them to the event log.

    The log is partitioned by ``valid``, keeping invalid events apart.  Events
    already in the log are not appended again, so a rerun after a stop adds
    nothing twice.  Returns the whole log.
    """
    t = Tables(spark, data_dir)
    path = log or f"{run_dir(spark, 'ingest_ride_events')}/ride_event_log"
    rows = validated(t.ride_events, t.riders)
    existing = read_or_none(spark, path)
    if existing is not None:
        rows = unlogged(rows, existing)
    rows.write.mode("append").partitionBy("valid").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.select("ride_id", "passenger_id", "driver_id", "event_name", "event_ordinal", "created_at",
                         F.col("valid").cast("boolean").alias("valid"), "reason")


# ---------------------------------------------------------------- outcomes

_OUTCOMES_CTE = """
e AS (SELECT DISTINCT ride_id, passenger_id, driver_id,
             replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS name, created_at
      FROM ride_events),
k AS (SELECT * FROM e WHERE name IN ('ride_requested','ride_accepted','ride_boarded','ride_finished',
                                     'ride_not_accepted','ride_cancelled')),
oc AS (SELECT ride_id, arg_min(passenger_id, created_at) AS passenger_id,
              arg_min(driver_id, created_at) FILTER (WHERE driver_id IS NOT NULL) AS driver_id,
              min(created_at) AS requested_at,
              CASE WHEN bool_or(name = 'ride_finished') THEN 'completed'
                   WHEN bool_or(name = 'ride_not_accepted') THEN 'not accepted'
                   WHEN bool_or(name = 'ride_cancelled') AND bool_or(name = 'ride_accepted') THEN 'cancelled after accept'
                   WHEN bool_or(name = 'ride_cancelled') THEN 'cancelled after request'
                   ELSE 'open' END AS outcome
       FROM k GROUP BY ride_id)"""

RIDE_OUTCOMES_SQL = f"WITH {_OUTCOMES_CTE} SELECT * FROM oc"


def outcome_parts(events: DataFrame) -> DataFrame:
    """Per ride, the order-free aggregates an outcome is decided from (known events only)."""
    e = events.withColumn("_name", normalised_name(F.col("event_name")))
    e = e.where(F.col("_name").isin(RIDE_EVENTS))

    def seen(name: str) -> Column:
        return F.bool_or(F.col("_name") == name).alias(name)

    return e.groupBy("ride_id").agg(
        F.min_by("passenger_id", "created_at").alias("passenger_id"),
        F.min_by("driver_id", F.when(F.col("driver_id").isNotNull(), F.col("created_at"))).alias("driver_id"),
        F.min("created_at").alias("requested_at"),
        *[seen(n) for n in ("ride_finished", "ride_not_accepted", "ride_cancelled", "ride_accepted")],
    )


def outcome_of(parts: DataFrame) -> DataFrame:
    c = F.col
    outcome = (
        F.when(c("ride_finished"), "completed")
        .when(c("ride_not_accepted"), "not accepted")
        .when(c("ride_cancelled") & c("ride_accepted"), "cancelled after accept")
        .when(c("ride_cancelled"), "cancelled after request")
        .otherwise("open")
    )
    return parts.select("ride_id", "passenger_id", "driver_id", "requested_at", outcome.alias("outcome"))


def outcomes(events: DataFrame) -> DataFrame:
    """One row per ride with a known event: passenger, driver, request time and outcome."""
    return outcome_of(outcome_parts(events))


def ride_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each ride's events into completed, not accepted, cancelled after request or accept, or open."""
    return outcomes(Tables(spark, data_dir).ride_events)


DAILY_RIDE_OUTCOMES_SQL = f"""
WITH {_OUTCOMES_CTE},
d AS (SELECT CAST(requested_at AS DATE) AS day, outcome, count(*) AS rides FROM oc GROUP BY 1, 2)
SELECT day, outcome, rides, rides / CAST(sum(rides) OVER (PARTITION BY day) AS DOUBLE) AS share FROM d
"""


def daily_ride_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per request day and outcome, with each outcome's share of the day."""
    o = outcomes(Tables(spark, data_dir).ride_events)
    d = o.groupBy(F.to_date("requested_at").alias("day"), "outcome").agg(F.count(F.lit(1)).alias("rides"))
    return d.select("day", "outcome", "rides",
                    (F.col("rides") / F.sum("rides").over(Window.partitionBy("day"))).alias("share"))


DRIVER_COMPLETION_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT driver_id, count(*) AS rides, count(*) FILTER (WHERE outcome = 'completed') AS completed,
       count(*) FILTER (WHERE outcome = 'cancelled after accept') AS cancelled,
       count(*) FILTER (WHERE outcome = 'completed') / CAST(count(*) AS DOUBLE) AS completion_rate,
       EXISTS (SELECT 1 FROM riders r WHERE r.id = oc.driver_id AND r.role = 'driver') AS known_driver
FROM oc WHERE driver_id IS NOT NULL GROUP BY driver_id
"""


def driver_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: rides, completed, cancelled after accept, completion rate and whether the driver is known."""
    t = Tables(spark, data_dir)
    o = outcomes(t.ride_events).where(F.col("driver_id").isNotNull())
    per = o.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("outcome") == "completed").alias("completed"),
        F.count_if(F.col("outcome") == "cancelled after accept").alias("cancelled"),
    )
    drivers = t.riders.where(F.col("role") == "driver").select(F.col("id").alias("driver_id"), F.lit(True).alias("_k"))
    return per.join(drivers, "driver_id", "left").select(
        "driver_id", "rides", "completed", "cancelled", (F.col("completed") / F.col("rides")).alias("completion_rate"),
        F.coalesce("_k", F.lit(False)).alias("known_driver"))


# ---------------------------------------------------------------- passengers and keys

SINGLE_DRIVER_PASSENGERS_SQL = """
SELECT p.id, p.first_name, p.last_name FROM riders p
WHERE p.role = 'passenger' AND EXISTS (
  SELECT 1 FROM riders d WHERE d.role = 'driver' AND d.id = ALL (
    SELECT e.driver_id FROM ride_events e
    WHERE e.passenger_id = p.id AND e.created_at >= TIMESTAMP '2024-01-01 00:00:00'
      AND replace(lower(regexp_replace(e.event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') = 'ride_accepted'))
"""


def single_driver_passengers(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Passengers all of whose accepted rides since ``since`` had one and the same known driver.

    The ``= ALL`` subquery becomes per-passenger counts and extremes: a
    passenger qualifies when every accepted event has a driver, the smallest
    and largest driver agree and that driver is known.  A passenger with no
    such event qualifies when any driver exists (the empty ALL is true).
    """
    t = Tables(spark, data_dir)
    accepted = t.ride_events.where(  # resent copies change none of the comparisons below
        (F.col("created_at") >= wall_clock(since))
        & (normalised_name(F.col("event_name")) == "ride_accepted"))
    per = accepted.groupBy(F.col("passenger_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("driver_id").alias("_nd"),
        F.min("driver_id").alias("_lo"), F.max("driver_id").alias("_hi"))
    drivers = t.riders.where(F.col("role") == "driver").select(F.col("id").alias("_lo"), F.lit(True).alias("_known"))
    any_driver = t.riders.agg(F.count_if(F.col("role") == "driver").alias("_drivers"))
    passengers = t.riders.where(F.col("role") == "passenger").select("id", "first_name", "last_name")
    j = passengers.join(per, "id", "left").join(drivers, "_lo", "left").crossJoin(F.broadcast(any_driver))
    ok = F.when(F.col("_n").isNull(), F.col("_drivers") > 0).otherwise(
        (F.col("_n") == F.col("_nd")) & (F.col("_lo") == F.col("_hi")) & F.col("_known").isNotNull())
    return j.where(ok).select("id", "first_name", "last_name")


PASSENGERS_CANCELLED_UNASSIGNED_SQL = """
SELECT id, first_name, last_name FROM riders r
WHERE role = 'passenger' AND starts_with(first_name, 'T') AND id IN (
  SELECT passenger_id FROM ride_events WHERE driver_id IS NULL
     AND replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') = 'ride_cancelled')
"""


def passengers_cancelled_unassigned(spark: SparkSession, data_dir: str, prefix: str = "T") -> DataFrame:
    """Passengers whose first name starts with ``prefix`` and who cancelled a ride before any driver was assigned."""
    t = Tables(spark, data_dir)
    cancels = t.ride_events.where(F.col("driver_id").isNull()
                                  & (normalised_name(F.col("event_name")) == "ride_cancelled"))
    return (
        t.riders.where((F.col("role") == "passenger") & F.col("first_name").startswith(prefix))
        .join(cancels.select(F.col("passenger_id").alias("id")).distinct(), "id", "left_semi")
        .select("id", "first_name", "last_name")
    )


RIDER_KEY_CHECK_SQL = """
WITH e AS (SELECT DISTINCT ride_id, created_at, passenger_id, driver_id FROM ride_events)
SELECT ride_id, created_at, 'passenger_id' AS column_name, passenger_id AS missing_id FROM e
WHERE NOT EXISTS (SELECT 1 FROM riders r WHERE r.id = e.passenger_id AND r.role = 'passenger')
UNION ALL
SELECT ride_id, created_at, 'driver_id', driver_id FROM e
WHERE driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM riders r WHERE r.id = e.driver_id AND r.role = 'driver')
"""


def rider_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose passenger or driver id names no rider of the right role (NULL ids pass)."""
    t = Tables(spark, data_dir)

    def key(column: str, role: str) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.col(column).alias("missing_id"), F.lit(role).alias("role"))

    keys = distinct_events(t.ride_events).select(
        "ride_id", "created_at", F.inline(F.array(key("passenger_id", "passenger"), key("driver_id", "driver"))))
    known = t.riders.select(F.col("id").alias("missing_id"), "role").distinct()
    return keys.where(F.col("missing_id").isNotNull()).join(known, ["missing_id", "role"], "left_anti").select(
        "ride_id", "created_at", "column_name", "missing_id")


DUPLICATE_NATIONAL_IDS_SQL = """
SELECT regexp_replace(national_id, '^\\s+|\\s+$', '', 'g') AS national_id, count(*) AS riders, list(id ORDER BY id) AS rider_ids
FROM riders WHERE national_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def duplicate_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ids (trimmed) held by more than one rider."""
    r = Tables(spark, data_dir).riders.where(F.col("national_id").isNotNull())
    return (
        r.groupBy(strip(F.col("national_id")).alias("national_id"))
        .agg(F.count(F.lit(1)).alias("riders"), F.array_sort(F.collect_list("id")).alias("rider_ids"))
        .where("riders >= 2")
    )


NUMBER_RIDE_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at, ride_id) AS event_id, ride_id, passenger_id, driver_id, event_name, created_at
FROM (SELECT DISTINCT * FROM ride_events)
"""


def number_ride_events(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Serial ids after ``start`` for every distinct event, in (created_at, ride_id) order, gap-free."""
    e = distinct_events(Tables(spark, data_dir).ride_events)
    numbered = row_numbers(e, [("created_at", True), ("ride_id", True)], "_pos")
    return numbered.select((F.col("_pos") + F.lit(start)).cast("long").alias("event_id"),
                           "ride_id", "passenger_id", "driver_id", "event_name", "created_at")


CLEAN_NATIONAL_IDS_SQL = """
SELECT id, national_id,
  CASE WHEN national_id IS NOT NULL THEN TRY_CAST(floor(TRY_CAST(trim(national_id) AS DECIMAL(38,18))) AS INTEGER) END
    AS national_number
FROM riders
"""


def clean_national_ids(spark: SparkSession, data_dir: str, fallback: int | None = None) -> DataFrame:
    """Riders' national id text as a 32-bit integer (floored), ``fallback`` when not a number or too large."""
    r = Tables(spark, data_dir).riders
    return r.select("id", "national_id", clean_integer(F.col("national_id"), fallback).alias("national_number"))


RIDE_WAIT_TIMES_SQL = """
WITH e AS (SELECT DISTINCT ride_id, created_at,
                  replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS name
           FROM ride_events),
r AS (SELECT ride_id, min(created_at) FILTER (WHERE name = 'ride_requested') AS requested_at,
             min(created_at) FILTER (WHERE name = 'ride_accepted') AS accepted_at,
             min(created_at) FILTER (WHERE name = 'ride_boarded') AS boarded_at
      FROM e GROUP BY ride_id)
SELECT ride_id, requested_at, accepted_at, boarded_at,
       (epoch_us(accepted_at) - epoch_us(requested_at)) / 60000000.0 AS wait_minutes,
       (epoch_us(boarded_at) - epoch_us(accepted_at)) / 60000000.0 AS pickup_minutes
FROM r WHERE requested_at IS NOT NULL
"""


def ride_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested ride: minutes from request to acceptance and from acceptance to
    boarding (first event of each kind; NULL when the step never happened)."""
    e = Tables(spark, data_dir).ride_events.withColumn("_name", normalised_name(F.col("event_name")))

    def first(name: str) -> Column:
        return F.min(F.when(F.col("_name") == name, F.col("created_at"))).alias(name.removeprefix("ride_") + "_at")

    r = e.groupBy("ride_id").agg(first("ride_requested"), first("ride_accepted"), first("ride_boarded"))

    def minutes(a: str, b: str) -> Column:
        return F.expr(f"timestampdiff(MICROSECOND, {a}, {b})") / 60_000_000.0

    return r.where(F.col("requested_at").isNotNull()).select(
        "ride_id", "requested_at", "accepted_at", "boarded_at",
        minutes("requested_at", "accepted_at").alias("wait_minutes"),
        minutes("accepted_at", "boarded_at").alias("pickup_minutes"))


MONTHLY_ACTIVE_PASSENGERS_SQL = f"""
WITH {_OUTCOMES_CTE},
m AS (SELECT DISTINCT passenger_id, CAST(date_trunc('month', requested_at) AS DATE) AS month
      FROM oc WHERE outcome = 'completed')
SELECT m.month, count(*) AS passengers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m p WHERE p.passenger_id = m.passenger_id
                                                   AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))) AS returning
FROM m GROUP BY m.month
"""


def monthly_active_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: passengers with a completed ride requested that month, and how many of
    them also completed one in the month before (month is the first day of the month).

    Works on distinct (passenger, month) pairs; "rode the month before" is an
    equi-join of each pair with the pair one month earlier, so a passenger
    with many rides is one row per month.
    """
    o = outcomes(Tables(spark, data_dir).ride_events).where(F.col("outcome") == "completed")
    m = o.select("passenger_id", F.trunc("requested_at", "month").alias("month")).distinct()
    before = m.select("passenger_id", F.add_months("month", 1).alias("month"), F.lit(True).alias("_before"))
    return m.join(before, ["passenger_id", "month"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("passengers"), F.count("_before").alias("returning"))


DRIVER_SHIFT_GAPS_SQL = """
WITH e AS (SELECT DISTINCT ride_id, driver_id, created_at,
                  replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS name
           FROM ride_events),
r AS (SELECT ride_id, arg_min(driver_id, created_at) FILTER (WHERE name = 'ride_accepted') AS driver_id,
             min(created_at) FILTER (WHERE name = 'ride_accepted') AS accepted_at,
             min(created_at) FILTER (WHERE name = 'ride_finished') AS finished_at
      FROM e GROUP BY ride_id),
g AS (SELECT driver_id, accepted_at,
             lag(finished_at) OVER (PARTITION BY driver_id ORDER BY accepted_at, ride_id) AS prev_finished
      FROM r WHERE driver_id IS NOT NULL AND accepted_at IS NOT NULL)
SELECT driver_id, CAST(accepted_at AS DATE) AS day, count(*) AS breaks,
       max((epoch_us(accepted_at) - epoch_us(prev_finished)) / 60000000.0) AS longest_break_minutes
FROM g WHERE prev_finished IS NOT NULL AND CAST(prev_finished AS DATE) = CAST(accepted_at AS DATE)
GROUP BY 1, 2
"""


def driver_shift_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and day: breaks between finishing one ride and accepting the next on the
    same day, and the longest of them in minutes.

    A ride's driver is the driver on its first acceptance.  The previous ride
    of a driver comes from ``with_previous`` (one ordered scan), not a window
    partitioned by driver, so a driver with a large share of rides is not one task.
    """
    from quire.operators.ordered import with_previous

    e = Tables(spark, data_dir).ride_events.withColumn("_name", normalised_name(F.col("event_name")))
    acc = F.col("_name") == "ride_accepted"
    r = e.groupBy("ride_id").agg(
        F.min_by("driver_id", F.when(acc, F.col("created_at"))).alias("driver_id"),
        F.min(F.when(acc, F.col("created_at"))).alias("accepted_at"),
        F.min(F.when(F.col("_name") == "ride_finished", F.col("created_at"))).alias("finished_at"),
    ).where(F.col("driver_id").isNotNull() & F.col("accepted_at").isNotNull())
    paired = with_previous(r, ["driver_id"], [("accepted_at", True), ("ride_id", True)], ["finished_at"])
    gaps = paired.where(F.col("prev_finished_at").isNotNull()
                        & (F.to_date("prev_finished_at") == F.to_date("accepted_at")))
    minutes = F.expr("timestampdiff(MICROSECOND, prev_finished_at, accepted_at)") / 60_000_000.0
    return gaps.groupBy("driver_id", F.to_date("accepted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("breaks"), F.max(minutes).alias("longest_break_minutes"))


WAIT_PERCENTILES = (0.5, 0.9, 0.99)


def ride_wait_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per request day: accepted rides and approximate percentiles (0.5, 0.9, 0.99) of the
    minutes from request to acceptance, each within ``1 / accuracy`` of the day's rides in rank.

    One mergeable quantile sketch per day: no sort of a day's rides and no
    day's rides gathered in one task.
    """
    w = ride_wait_times(spark, data_dir).where(F.col("wait_minutes").isNotNull())
    ps = F.array(*[F.lit(p) for p in WAIT_PERCENTILES])
    per_day = w.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), F.percentile_approx("wait_minutes", ps, accuracy).alias("_q"))
    return per_day.select("day", "rides", *[F.col("_q")[i].alias(f"p{int(p * 100)}_minutes")
                                            for i, p in enumerate(WAIT_PERCENTILES)])


PASSENGER_CANCELLATION_STREAKS_SQL = f"""
WITH {_OUTCOMES_CTE},
o AS (SELECT passenger_id, ride_id, requested_at, outcome LIKE 'cancelled%' AS c FROM oc),
n AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY requested_at, ride_id)
              - row_number() OVER (PARTITION BY passenger_id, c ORDER BY requested_at, ride_id) AS island FROM o),
s AS (SELECT passenger_id, island, count(*) AS len FROM n WHERE c GROUP BY 1, 2),
m AS (SELECT passenger_id, max(len) AS longest FROM s GROUP BY 1)
SELECT o.passenger_id, count(*) AS rides, CAST(coalesce(max(m.longest), 0) AS BIGINT) AS longest_cancelled_streak
FROM o LEFT JOIN m USING (passenger_id) GROUP BY o.passenger_id
"""


def passenger_cancellation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger (of a ride's first event): rides, and the longest run of consecutive rides,
    in request order, that ended cancelled (before or after acceptance); 0 if none.

    Gaps and islands without windows partitioned by passenger: two global
    ordered scans number the rides per passenger and per (passenger,
    cancelled); subtracting each group's first position makes the numbers
    relative, and their difference names the runs.
    """
    from quire.operators.ordered import row_numbers as numbered_rows

    o = outcomes(Tables(spark, data_dir).ride_events).select(
        "passenger_id", "ride_id", "requested_at", F.col("outcome").startswith("cancelled").alias("c"))
    a = numbered_rows(o, [("passenger_id", True), ("requested_at", True), ("ride_id", True)], "_p1")
    a = a.join(a.groupBy("passenger_id").agg(F.min("_p1").alias("_s1")), "passenger_id")
    b = numbered_rows(a, [("passenger_id", True), ("c", True), ("requested_at", True), ("ride_id", True)], "_p2")
    b = b.join(b.groupBy("passenger_id", "c").agg(F.min("_p2").alias("_s2")), ["passenger_id", "c"])
    runs = b.where("c").groupBy("passenger_id", ((F.col("_p1") - F.col("_s1")) - (F.col("_p2") - F.col("_s2")))
                                .alias("_island")).agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy("passenger_id").agg(F.max("_len").alias("_longest"))
    rides = o.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("rides"))
    return rides.join(longest, "passenger_id", "left").select(
        "passenger_id", "rides", F.coalesce("_longest", F.lit(0)).cast("long").alias("longest_cancelled_streak"))
