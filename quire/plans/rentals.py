"""Film-rental jobs over the rental change feed.

The feed holds one row when a copy is rented and another when it comes
back; copies are exact repeats of (rental_id, changed_at).  The current
state of a rental is the change with the greatest ``changed_at``, taken with
``max_by`` inside a partial aggregation, so arrival order never matters and
no window sorts a rental's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import wall_clock
from quire.operators.changes import update_where
from quire.operators.ordered import row_numbers
from quire.session import run_dir, stored
from quire.sources.tables import SCHEMAS, Tables, column_names, read_or_none
from quire.sources.writers import replace_partitions, snapshot

RENTAL_COLUMNS = column_names("rentals")
DEFAULT_BEGIN = dt.datetime(2024, 6, 1)
DEFAULT_END = dt.datetime(2024, 7, 1)


def latest_per_key(changes: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (exact repeats collapse)."""
    cols = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(F.max_by(F.struct(*cols), version).alias("_row")).select(key, "_row.*")


def upsert_latest(current: DataFrame | None, changes: DataFrame, key: str, version: str) -> DataFrame:
    """Merge ``changes`` into ``current`` by ``key``; a change older than the stored row never wins."""
    merged = changes if current is None else current.select(*changes.columns).unionByName(changes)
    return latest_per_key(merged, key, version)


def current_rentals(rentals: DataFrame) -> DataFrame:
    return latest_per_key(rentals, "rental_id", "changed_at").select(*RENTAL_COLUMNS)


RENTAL_CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC) AS rn FROM (SELECT DISTINCT * FROM rentals))
WHERE rn = 1
"""


RENTALS_PER_RANGE = 1_000_000


def id_range(rental_id: Column) -> Column:
    """Folder of a rental in the stored tables: rentals with neighbouring ids lie together."""
    return F.floor(rental_id / RENTALS_PER_RANGE)


def rental_current_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the rental change feed into the current rental table (one row per rental).

    ``table`` names the current table; its rows are merged with the feed and a
    change older than a stored row is ignored.  Rentals are stored by ranges of
    their id, and only the ranges that the feed names are read and replaced.
    The merged rows are computed and stored elsewhere first, so a run that fails
    on the way leaves the table as it was.  A plain Parquet table is taken over
    and laid out anew by the first run.
    """
    path = table or f"{run_dir(spark, 'rental_current_state')}/rentals_current"
    changes = Tables(spark, data_dir).rentals.withColumn("id_range", id_range(F.col("rental_id")))
    current = read_or_none(spark, path)
    plain = current is not None and "id_range" not in current.columns
    if plain:
        current = current.withColumn("id_range", id_range(F.col("rental_id")))
    elif current is not None:
        current = current.join(changes.select("id_range").distinct(), "id_range", "left_semi")
    merged = stored(upsert_latest(current, changes, "rental_id", "changed_at"), "rental_current_state")
    if plain:
        merged.write.mode("overwrite").partitionBy("id_range").parquet(path)
    else:
        replace_partitions(merged, path, "id_range", f"{SCHEMAS['rentals']}, id_range long")
    return spark.read.schema(f"{SCHEMAS['rentals']}, id_range long").parquet(path).select(*RENTAL_COLUMNS)


OVERDUE_AUDIT_SQL = """
SELECT DISTINCT r.rental_id, r.changed_at, r.customer_id, r.film_id,
       CAST(trunc((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 1000000) AS BIGINT) AS kept_seconds,
       f.rental_duration AS allowed_days
FROM rentals r JOIN films f ON f.film_id = r.film_id
WHERE r.return_date IS NOT NULL AND r.return_date > r.rental_date + to_days(f.rental_duration)
"""


def overdue_rows(changes: DataFrame, films: DataFrame) -> DataFrame:
    """Returned rentals kept strictly longer than their film allows (open rentals and unknown films never logged)."""
    f = films.select("film_id", F.col("rental_duration").alias("allowed_days"))
    returned = changes.where(F.col("return_date").isNotNull())
    j = returned.join(f, "film_id")
    late = F.col("return_date") > F.col("rental_date") + F.make_dt_interval(F.col("allowed_days"))
    return j.where(late).select(
        "rental_id", "changed_at", "customer_id", "film_id",
        F.expr("timestampdiff(SECOND, rental_date, return_date)").cast("long").alias("kept_seconds"),
        "allowed_days",
    ).dropDuplicates(["rental_id", "changed_at"])


def overdue_audit(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Log each returned rental kept longer than its film allows; appends to the overdue log
    (rows already logged are not appended again) and returns this run's entries."""
    t = Tables(spark, data_dir)
    path = log or f"{run_dir(spark, 'overdue_audit')}/overdue_log"
    rows = overdue_rows(t.rentals, t.films)
    existing = read_or_none(spark, path)
    if existing is not None:
        rows = rows.join(existing.select("rental_id", "changed_at"), ["rental_id", "changed_at"], "left_anti")
    batch = snapshot(rows, f"{path}.batch-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}")
    batch.write.mode("append").parquet(path)
    return batch


def in_period(rentals: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rentals made strictly between ``begin`` and ``end`` (a rental at either bound is excluded).

    Applied to the current row of each rental, as the period is a property
    of the rental's present state.
    """
    return rentals.where((F.col("rental_date") > wall_clock(begin)) & (F.col("rental_date") < wall_clock(end)))


RENTED_BETWEEN_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC) AS rn
             FROM (SELECT DISTINCT * FROM rentals)) WHERE rn = 1)
SELECT c.rental_id, c.film_id, f.title FROM cur c LEFT JOIN films f ON f.film_id = c.film_id
WHERE c.rental_date > TIMESTAMP '2024-06-01 00:00:00' AND c.rental_date < TIMESTAMP '2024-07-01 00:00:00'
"""


def rented_between(spark: SparkSession, data_dir: str, begin: dt.datetime = DEFAULT_BEGIN,
                   end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Titles of rentals made strictly between ``begin`` and ``end``."""
    t = Tables(spark, data_dir)
    cur = in_period(current_rentals(t.rentals), begin, end)
    return cur.join(t.films.select("film_id", "title"), "film_id", "left").select("rental_id", "film_id", "title")


UNRETURNED_CUSTOMERS_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC) AS rn
             FROM (SELECT DISTINCT * FROM rentals)) WHERE rn = 1)
SELECT DISTINCT customer_id FROM cur
WHERE rental_date > TIMESTAMP '2024-06-01 00:00:00' AND rental_date < TIMESTAMP '2024-07-01 00:00:00'
  AND return_date IS NULL
"""


def unreturned_customers(spark: SparkSession, data_dir: str, begin: dt.datetime = DEFAULT_BEGIN,
                         end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Customers holding a rental from the period that has not come back (NULL customer kept once)."""
    t = Tables(spark, data_dir)
    cur = in_period(current_rentals(t.rentals), begin, end)
    return cur.where(F.col("return_date").isNull()).select("customer_id").distinct()


_CURRENT_CTE = """cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC) AS rn
             FROM (SELECT DISTINCT * FROM rentals)) WHERE rn = 1)"""

RENTALS_BY_STORE_CATEGORY_SQL = f"""
WITH {_CURRENT_CTE}
SELECT c.store_id, f.category, count(*) AS rentals FROM cur c JOIN films f ON f.film_id = c.film_id GROUP BY 1, 2
"""


def rentals_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per store and film category (rentals of unknown films left out)."""
    t = Tables(spark, data_dir)
    cur = current_rentals(t.rentals).select("film_id", "store_id")
    per_film = cur.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("n"))
    return per_film.join(t.films.select("film_id", "category"), "film_id").groupBy("store_id", "category").agg(
        F.sum("n").alias("rentals"))


RENTAL_CROSSTAB_SQL = f"""
WITH {_CURRENT_CTE}
SELECT f.category, count(*) FILTER (WHERE c.store_id = 1) AS store_1, count(*) FILTER (WHERE c.store_id = 2) AS store_2
FROM cur c JOIN films f ON f.film_id = c.film_id GROUP BY 1
"""


def rental_crosstab(spark: SparkSession, data_dir: str, stores: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Rentals per film category with one column per store (NULL when none; other stores ignored)."""
    t = Tables(spark, data_dir)
    cur = current_rentals(t.rentals).select("film_id", "store_id")
    per_film = cur.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("n"))
    j = per_film.join(t.films.select("film_id", "category"), "film_id")
    return j.groupBy("category").agg(
        *[F.sum(F.when(F.col("store_id") == s, F.col("n"))).cast("long").alias(f"store_{s}") for s in stores])


PAYMENT_ROLLUP_SQL = f"""
WITH {_CURRENT_CTE},
p AS (SELECT c.store_id, f.category, c.film_id, c.amount FROM cur c LEFT JOIN films f ON f.film_id = c.film_id
      WHERE c.amount IS NOT NULL),
r AS (SELECT CAST(3 - grouping(store_id) - grouping(category) - grouping(film_id) AS INTEGER) AS level,
             store_id, category, film_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
      FROM p GROUP BY ROLLUP (store_id, category, film_id))
SELECT * FROM r WHERE level > 0
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(15,2)) FROM p
"""


def payments(t: Tables) -> DataFrame:
    """Non-NULL amounts of current rentals, with the film's category (NULL if unknown)."""
    cur = current_rentals(t.rentals).where(F.col("amount").isNotNull())
    return cur.join(t.films.select("film_id", "category"), "film_id", "left")


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment totals by store, category and film, with subtotals and a grand total."""
    p = payments(Tables(spark, data_dir))
    per_film = p.groupBy("store_id", "category", "film_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    levels = per_film.rollup("store_id", "category", "film_id").agg(
        (3 - F.grouping("store_id") - F.grouping("category") - F.grouping("film_id")).cast("int").alias("level"),
        F.sum("n").alias("payments"), F.sum("a").cast("decimal(15,2)").alias("amount"),
    ).where("level > 0")
    total = per_film.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("payments"),
                         F.sum("a").cast("decimal(15,2)").alias("amount")).select(
        F.lit(0).alias("level"), F.lit(None).cast("bigint").alias("store_id"),
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("bigint").alias("film_id"),
        "payments", "amount")
    return levels.select("level", "store_id", "category", "film_id", "payments", "amount").unionByName(total)


DAILY_FILM_REVENUE_SQL = f"""
WITH {_CURRENT_CTE}
SELECT film_id, CAST(payment_date AS DATE) AS day, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
FROM cur WHERE amount IS NOT NULL GROUP BY 1, 2
"""


def daily_film_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and payment count per film and payment day."""
    cur = current_rentals(Tables(spark, data_dir).rentals).where(F.col("amount").isNotNull())
    return cur.groupBy("film_id", F.to_date("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"))


FILM_LENGTH_RANK_SQL = """
SELECT film_id, category, length,
       CAST(rank() OVER (PARTITION BY category ORDER BY length DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY length DESC) AS INTEGER) AS dense_rank
FROM films WHERE length IS NOT NULL
"""


def film_length_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films ranked by length within their category, longest first (ties share a rank)."""
    from quire.operators.ordered import value_ranks

    f = Tables(spark, data_dir).films.where(F.col("length").isNotNull()).select("film_id", "category", "length")
    return value_ranks(f, "length", ascending=False, partition_by=["category"]).select(
        "film_id", "category", "length", "rank", "dense_rank")


FILM_LISTING_BY_CATEGORY_SQL = """
SELECT row_number() OVER (ORDER BY category, title, film_id) AS row_order, film_id, title,
       CASE WHEN row_number() OVER (PARTITION BY category ORDER BY title, film_id) = 1 THEN category ELSE '' END
         AS category_label
FROM films
"""


def film_listing_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed film list by category, title and id; the category shown on its first line only."""
    f = Tables(spark, data_dir).films.select("film_id", "title", "category")
    numbered = row_numbers(f, [("category", True), ("title", True), ("film_id", True)], "row_order")
    firsts = numbered.groupBy("category").agg(F.min("row_order").alias("_first"))
    return numbered.join(firsts, "category").select(
        F.col("row_order").cast("long").alias("row_order"), "film_id", "title",
        F.when(F.col("row_order") == F.col("_first"), F.col("category")).otherwise(F.lit("")).alias("category_label"))


EXTEND_RENTAL_DURATIONS_SQL = """
SELECT film_id, title, length, rental_duration + 1 AS rental_duration, rental_rate, category_id, category FROM films
"""


def extend_rental_durations(spark: SparkSession, data_dir: str, inc: int = 1, category: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Add ``inc`` days to the allowed rental duration of all films, or of one category; write and return."""
    out = out_dir or run_dir(spark, "extend_rental_durations")
    f = Tables(spark, data_dir).films
    where = None if category is None else F.col("category") == F.lit(category)
    updated = update_where(f, {"rental_duration": F.col("rental_duration") + F.lit(inc)}, where)
    return snapshot(updated, f"{out}/films")


FILM_RENTAL_GAPS_SQL = f"""
WITH {_CURRENT_CTE},
g AS (SELECT film_id, inventory_id,
             datediff('day', CAST(lag(return_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id) AS DATE),
                      CAST(rental_date AS DATE)) AS idle_days
      FROM cur)
SELECT film_id, count(DISTINCT inventory_id) AS copies, count(*) AS rentals,
       CAST(max(idle_days) AS INTEGER) AS longest_idle_days, avg(idle_days) AS mean_idle_days
FROM g GROUP BY film_id
"""


def film_rental_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: copies, rentals, and the idle days between a copy's return and its next rental
    (longest and mean; NULL when no copy came back and went out again).

    The window runs per copy (``inventory_id``); a copy's history is bounded
    by time, since a copy is out at most once at a time.
    """
    cur = current_rentals(Tables(spark, data_dir).rentals)
    w = Window.partitionBy("inventory_id").orderBy("rental_date", "rental_id")
    idle = F.datediff(F.to_date("rental_date"), F.to_date(F.lag("return_date").over(w)))
    g = cur.select("film_id", "inventory_id", idle.alias("idle_days"))
    per_copy = g.groupBy("film_id", "inventory_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("idle_days").alias("mx"), F.sum("idle_days").alias("s"),
        F.count("idle_days").alias("c"))
    return per_copy.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("n").alias("rentals"),
        F.max("mx").cast("int").alias("longest_idle_days"), F.try_divide(F.sum("s").cast("double"), F.sum("c").cast("double")).alias("mean_idle_days"))


STORE_STAFF_RENTALS_SQL = f"""
WITH {_CURRENT_CTE},
m AS (SELECT store_id, staff_id, strftime(rental_date, '%Y-%m') AS month, amount FROM cur)
SELECT CASE WHEN grouping(staff_id) = 1 THEN 'store' ELSE 'staff' END AS level, store_id, staff_id, month,
       count(*) AS rentals, count(amount) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
FROM m GROUP BY GROUPING SETS ((store_id, staff_id, month), (store_id))
"""


def store_staff_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, payments and amount per store, staff member and month of renting, with
    a subtotal per store (level 'store', staff and month NULL)."""
    cur = current_rentals(Tables(spark, data_dir).rentals).select(
        "store_id", "staff_id", F.date_format("rental_date", "yyyy-MM").alias("month"), "amount")
    gid = F.grouping_id()
    return cur.groupingSets([["store_id", "staff_id", "month"], ["store_id"]], "store_id", "staff_id", "month").agg(
        F.when(gid == 0, "staff").otherwise("store").alias("level"),
        F.count(F.lit(1)).alias("rentals"), F.count("amount").alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("amount"),
    ).select("level", "store_id", "staff_id", "month", "rentals", "payments", "amount")


DAILY_CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {_CURRENT_CTE},
d AS (SELECT CAST(c.payment_date AS DATE) AS day, f.category, count(*) AS payments, sum(c.amount) AS amount
      FROM cur c JOIN films f ON f.film_id = c.film_id WHERE c.amount IS NOT NULL GROUP BY 1, 2)
SELECT day, category, payments, CAST(amount AS DECIMAL(15,2)) AS amount,
       CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY day) AS DOUBLE), 0) AS share
FROM d
"""


def daily_category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and amount per payment day and film category, with each category's
    share of the day's amount (rentals of unknown films left out).

    Payments are reduced to (day, film) before the film join, and the share
    window runs over a day's categories only.
    """
    t = Tables(spark, data_dir)
    cur = current_rentals(t.rentals).where(F.col("amount").isNotNull())
    per_film = cur.groupBy(F.to_date("payment_date").alias("day"), "film_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    d = per_film.join(t.films.select("film_id", "category"), "film_id").groupBy("day", "category").agg(
        F.sum("n").alias("payments"), F.sum("a").cast("decimal(15,2)").alias("amount"))
    day_total = F.sum(F.col("amount").cast("double")).over(Window.partitionBy("day"))
    return d.select("day", "category", "payments", "amount",
                    F.try_divide(F.col("amount").cast("double"), F.when(day_total != 0, day_total)).alias("share"))


OVERDUE_CUSTOMER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT r.rental_id, r.changed_at, r.customer_id,
                  trunc((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 1000000) - f.rental_duration * 86400 AS over_s
           FROM rentals r JOIN films f ON f.film_id = r.film_id
           WHERE r.return_date IS NOT NULL AND r.return_date > r.rental_date + to_days(f.rental_duration))
SELECT customer_id, count(*) AS overdue_returns, sum(over_s) / 86400.0 AS days_over, max(over_s) / 86400.0 AS worst_days_over
FROM o GROUP BY customer_id
"""


def overdue_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film-shop customer: overdue returns, total days kept beyond the allowance and the
    worst single case (customers unknown on the change row form one NULL group)."""
    t = Tables(spark, data_dir)
    o = overdue_rows(t.rentals, t.films).select(
        "customer_id", (F.col("kept_seconds") - F.col("allowed_days") * 86400).alias("over_s"))
    return o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("overdue_returns"),
        (F.sum("over_s") / 86400.0).alias("days_over"), (F.max("over_s") / 86400.0).alias("worst_days_over"))


STAFF_OVERDUE_RATE_SQL = f"""
WITH {_CURRENT_CTE},
r AS (SELECT c.staff_id, strftime(c.rental_date, '%Y-%m') AS month,
             c.return_date > c.rental_date + to_days(f.rental_duration) AS late
      FROM cur c JOIN films f ON f.film_id = c.film_id WHERE c.return_date IS NOT NULL)
SELECT staff_id, month, count(*) AS returned, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / CAST(count(*) AS DOUBLE) AS late_share
FROM r GROUP BY 1, 2
"""


def staff_overdue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff member and month of renting: returned rentals, how many came back later
    than the film allows, and that share (rentals of unknown films left out)."""
    t = Tables(spark, data_dir)
    cur = current_rentals(t.rentals).where(F.col("return_date").isNotNull())
    j = cur.join(t.films.select("film_id", F.col("rental_duration").alias("_days")), "film_id")
    late = F.col("return_date") > F.col("rental_date") + F.make_dt_interval(F.col("_days"))
    g = j.groupBy("staff_id", F.date_format("rental_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("returned"), F.count_if(late).alias("late"))
    return g.select("staff_id", "month", "returned", "late",
                    (F.col("late") / F.col("returned")).alias("late_share"))


FILM_CATEGORY_LOYALTY_SQL = f"""
WITH {_CURRENT_CTE},
c AS (SELECT r.customer_id, f.category, count(*) AS n FROM cur r JOIN films f ON f.film_id = r.film_id
      WHERE r.customer_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT customer_id, sum(n) AS total, max(n) AS top FROM c GROUP BY 1)
SELECT t.customer_id, t.total AS rentals, string_agg(c.category, ', ' ORDER BY c.category) AS top_categories,
       t.top AS top_rentals, t.top / CAST(t.total AS DOUBLE) AS loyalty
FROM t JOIN c ON c.customer_id = t.customer_id AND c.n = t.top GROUP BY t.customer_id, t.total, t.top
"""


def film_category_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film-shop customer: rentals of known films, their most rented categories (ties
    joined in name order), that count and its share of the customer's rentals."""
    t = Tables(spark, data_dir)
    cur = current_rentals(t.rentals).where(F.col("customer_id").isNotNull()).select("customer_id", "film_id")
    per_film = cur.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("n"))
    c = per_film.join(t.films.select("film_id", "category"), "film_id").groupBy("customer_id", "category").agg(
        F.sum("n").alias("n"))
    totals = c.groupBy("customer_id").agg(F.sum("n").alias("rentals"), F.max("n").alias("top_rentals"))
    tops = c.join(totals, "customer_id").where(F.col("n") == F.col("top_rentals")).groupBy(
        "customer_id", "rentals", "top_rentals").agg(F.array_sort(F.collect_list("category")).alias("_c"))
    return tops.select("customer_id", "rentals", F.array_join("_c", ", ").alias("top_categories"), "top_rentals",
                       (F.col("top_rentals") / F.col("rentals")).alias("loyalty"))
