"""Accounts of the film shop by day: a stored day book corrected from rental changes, and the stock still out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import wall_clock
from quire.plans.rentals import RENTAL_CURRENT_STATE_SQL, current_rentals, id_range, latest_per_key
from quire.session import run_dir, stored
from quire.sources.tables import Tables, read_or_none
from quire.sources.writers import replace_partitions

# ---------------------------------------------------------------- day book

RENTAL_DAY_BOOK_SQL = f"""
SELECT store_id, CAST(rental_date AS DATE) AS day, count(*) AS rentals, count(return_date) AS returned,
       CAST(sum(amount) AS DECIMAL(15,2)) AS amount
FROM ({RENTAL_CURRENT_STATE_SQL}) GROUP BY 1, 2
"""

RENTAL_FACTS = ("rental_id long, store_id long, day date, returned boolean, amount decimal(5,2), changed_at timestamp_ntz, "
                "month string")
DAY_BOOK = "store_id long, day date, rentals long, returned long, amount decimal(15,2), month string"


def day_totals(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy("month", "store_id", "day").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if("returned").alias("returned"), F.sum("amount").alias("amount"))


def _entered(changes: DataFrame, places: DataFrame | None) -> DataFrame:
    """(range, rental_id, month, known) for each month under which the rentals of ``changes`` were ever entered."""
    found = changes.select(id_range(F.col("rental_id")).alias("range"), "rental_id", "month")
    if places is None:
        return found.withColumn("known", F.lit(False))
    earlier = places.join(found, ["range", "rental_id"], "left_semi").select(*found.columns)
    both = found.withColumn("known", F.lit(False)).unionByName(earlier.withColumn("known", F.lit(True)))
    return both.groupBy("range", "rental_id", "month").agg(F.bool_or("known").alias("known"))


def correct_day_book(changes: DataFrame, folder: str) -> None:
    """Apply a batch of rental changes to the day book stored in ``folder``.

    The folder holds the day book and the current rentals, both by month of
    renting, and under which months each rental was ever entered (``places``).
    Only the months that the batch's rentals are or were entered under are read
    and written again.  Their days are added up from the rentals themselves, so a
    repeated or older change alters nothing, and a rental moved to another day
    leaves its old one.  A month is replaced even if nothing is left of it: its
    one row then has no store.

    Run a batch that failed again.  ``places`` is added to first, so the second
    run finds every month that the first one may have changed.
    """
    spark = changes.sparkSession
    batch = latest_per_key(changes.select(
        "rental_id", "store_id", F.to_date("rental_date").alias("day"), F.col("return_date").isNotNull().alias("returned"),
        "amount", "changed_at", F.date_format("rental_date", "yyyy-MM").alias("month")), "rental_id", "changed_at")
    entered = stored(_entered(batch, read_or_none(spark, f"{folder}/places")), "day-book-places")
    months = [r.month for r in entered.select("month").distinct().collect()]  # no more than the calendar has
    entered.where(~F.col("known")).drop("known").hint("rebalance", "range").write.mode("append").partitionBy("range").parquet(
        f"{folder}/places")
    if read_or_none(spark, f"{folder}/rentals") is not None:
        kept = spark.read.schema(RENTAL_FACTS).parquet(f"{folder}/rentals").where(
            F.col("month").isin(months) & F.col("rental_id").isNotNull())
        batch = latest_per_key(kept.unionByName(batch), "rental_id", "changed_at")
    rentals = stored(batch, "day-book-rentals")
    emptied = entered.select("month").distinct().join(rentals, "month", "left_anti")
    for name, rows, schema in (("rentals", rentals, RENTAL_FACTS), ("book", day_totals(rentals), DAY_BOOK)):
        replace_partitions(rows.unionByName(emptied, allowMissingColumns=True), f"{folder}/{name}", "month", schema)


def read_day_book(spark: SparkSession, folder: str) -> DataFrame:
    book = spark.read.schema(DAY_BOOK).parquet(f"{folder}/book").where(F.col("store_id").isNotNull())
    return book.select("store_id", "day", "rentals", "returned", "amount")


def rental_day_book(spark: SparkSession, data_dir: str, folder: str | None = None,
                    closings: tuple[dt.datetime, ...] = (dt.datetime(2024, 10, 1),)) -> DataFrame:
    """Rentals, returns and takings per store and day of renting, kept in ``folder`` and corrected by each batch.

    The change feed is applied in batches that end at the ``closings``, as it
    would have come in; a return corrects the day on which the film was rented.
    """
    folder = folder or run_dir(spark, "rental_day_book")
    feed, begin = Tables(spark, data_dir).rentals, F.lit(True)
    for end in (*closings, None):
        until = F.lit(True) if end is None else F.col("changed_at") < wall_clock(end)
        correct_day_book(feed.where(begin & until), folder)
        begin = ~until
    return read_day_book(spark, folder)


# ---------------------------------------------------------------- stock

FILM_STOCK_BY_DAY_SQL = f"""
WITH r AS ({RENTAL_CURRENT_STATE_SQL}),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM (
  SELECT CAST(least(min(rental_date), min(return_date)) AS DATE) AS lo,
         CAST(greatest(max(rental_date), max(return_date)) AS DATE) AS hi FROM r)),
o AS (SELECT store_id, CAST(rental_date AS DATE) AS day, count(*) AS rented FROM r GROUP BY 1, 2),
b AS (SELECT store_id, CAST(return_date AS DATE) AS day, count(*) AS returned FROM r WHERE return_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT store_id, CAST(rental_date AS DATE) AS f, CAST(return_date AS DATE) AS t, count(*) AS n FROM r GROUP BY ALL)
SELECT s.store_id, d.day, coalesce(any_value(o.rented), 0) AS rented, coalesce(any_value(b.returned), 0) AS returned,
       CAST(coalesce(sum(m.n), 0) AS BIGINT) AS still_out
FROM (SELECT DISTINCT store_id FROM r) s CROSS JOIN d
LEFT JOIN o ON o.store_id = s.store_id AND o.day = d.day LEFT JOIN b ON b.store_id = s.store_id AND b.day = d.day
LEFT JOIN m ON m.store_id = s.store_id AND m.f <= d.day AND (m.t IS NULL OR m.t > d.day) GROUP BY 1, 2
"""


def film_stock_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rented, brought back and still out at the end of each day, per store, days without movement included.

    Every rental adds to the day it was made and the day it came back; the rest
    works on these sums, one row for each store and day.  A film that came back
    on or before the day it was rented was never out at the end of a day.
    """
    rentals = current_rentals(Tables(spark, data_dir).rentals).select(
        "store_id", F.to_date("rental_date").alias("out"), F.to_date("return_date").alias("back"))
    stays = F.coalesce(F.col("back") > F.col("out"), F.lit(True)).cast("long")
    moves = rentals.select("store_id", F.inline(F.array(
        F.struct(F.col("out").alias("day"), F.lit(1).alias("rented"), F.lit(0).alias("returned"), stays.alias("change")),
        F.struct(F.col("back").alias("day"), F.lit(0).alias("rented"), F.lit(1).alias("returned"), (-stays).alias("change")),
    ))).where(F.col("day").isNotNull())
    daily = stored(moves.groupBy("store_id", "day").agg(*[F.sum(c).alias(c) for c in ("rented", "returned", "change")]),
                   "film-stock")
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = daily.select("store_id").distinct().join(F.broadcast(span)).select(
        "store_id", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("store_id").orderBy("day")
    return calendar.join(daily, ["store_id", "day"], "left").select(
        "store_id", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rented", "returned")],
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("still_out"))


# ---------------------------------------------------------------- late returns

PRIOR = 20  # rentals that a group's wider average counts for in its own


def late_rates(returned: DataFrame) -> DataFrame:
    """(film_id, rate): how often each film came back late, from ``returned`` (film_id, allowed_days, late).

    A film with few returns leans on films that may be kept for as many days,
    and these on all films.
    """
    def count(*keys: str) -> DataFrame:
        return returned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("k"))

    overall = returned.agg(F.try_divide(F.count_if("late"), F.count(F.lit(1))).alias("overall"))
    by_days = count("allowed_days").crossJoin(F.broadcast(overall)).select(
        "allowed_days", ((F.col("k") + PRIOR * F.col("overall")) / (F.col("n") + PRIOR)).alias("expected"))
    return count("film_id", "allowed_days").join(by_days, "allowed_days").select(
        "film_id", ((F.col("k") + PRIOR * F.col("expected")) / (F.col("n") + PRIOR)).alias("rate"))


def late_return_risk(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 1, 1),
                     out_dir: str | None = None) -> DataFrame:
    """How likely each rental made from ``as_of`` on is to come back late, learned from what was known before.

    ``out_dir`` gets the ``risks`` and a ``report``: the mean squared error over
    the rentals that have come back, beside that of one constant risk for all.
    """
    t, out, now = Tables(spark, data_dir), out_dir or run_dir(spark, "late_return_risk"), wall_clock(as_of)
    films = t.films.select("film_id", F.col("rental_duration").alias("allowed_days"))
    late = F.col("return_date") > F.col("rental_date") + F.make_dt_interval(F.col("allowed_days"))
    past = current_rentals(t.rentals.where(F.col("changed_at") < now)).where(F.col("return_date").isNotNull())
    past = stored(past.join(films, "film_id").select("film_id", "allowed_days", late.alias("late")), "past-returns")
    by_days = past.groupBy("allowed_days").agg(F.avg(F.col("late").cast("double")).alias("of_days"))
    always = past.agg(F.coalesce(F.avg(F.col("late").cast("double")), F.lit(0.5)).alias("constant"))
    new = current_rentals(t.rentals).where(F.col("rental_date") >= now).join(films, "film_id")
    judged = new.join(late_rates(past), "film_id", "left").join(by_days, "allowed_days", "left").crossJoin(F.broadcast(always))
    judged.select("rental_id", F.coalesce("rate", "of_days", "constant").alias("risk"), "constant",
                  late.cast("int").alias("outcome")).write.parquet(f"{out}/risks")
    risks = spark.read.parquet(f"{out}/risks")
    risks.where(F.col("outcome").isNotNull()).agg(
        F.count(F.lit(1)).alias("returned"), F.avg(F.pow(F.col("risk") - F.col("outcome"), F.lit(2))).alias("error"),
        F.avg(F.pow(F.col("constant") - F.col("outcome"), F.lit(2))).alias("constant_error")).write.parquet(f"{out}/report")
    return risks.select("rental_id", "risk")
