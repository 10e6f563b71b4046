"""Who buys what, and how to reach them: books bought together, recommendations,
returning customers, mailing lists and merged customer accounts."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import wall_clock
from quire.functions.text import match_key
from quire.operators.ordered import row_numbers
from quire.session import dealt, run_dir, stored
from quire.sources.tables import Tables
from quire.sources.writers import snapshot

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
EVIDENCE = 3  # standard deviations by which two books must share more sales than chance would give them
CAUTION = 100  # sales added to a book's own, so that few sales make weak evidence
BLOCK_ROWS = 4_000_000  # customers' candidate books that one task scores

# ---------------------------------------------------------------- books bought together

ALSO_BOUGHT_BOOKS_SQL = """
WITH l AS (SELECT DISTINCT saleid, bookid FROM sale_items
           WHERE saleid IN (SELECT id FROM book_sales) AND bookid IN (SELECT id FROM books)),
p AS (SELECT a.bookid, b.bookid AS other_bookid, count(*) AS together
      FROM l a JOIN l b ON a.saleid = b.saleid AND a.bookid <> b.bookid GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY bookid ORDER BY together DESC, other_bookid) AS rank FROM p)
SELECT r.bookid, CAST(rank AS INTEGER) AS rank, other_bookid, b.title, together
FROM r JOIN books b ON b.id = other_bookid WHERE rank <= 5
"""


def bought_together(lines: DataFrame, rows: int) -> DataFrame:
    """(bookid, other_bookid, together): every pair of books with the number of sales that hold both, either way round.

    ``lines`` holds distinct (saleid, bookid), about ``rows`` of them.  Each pair
    is counted once, in id order, and turned round after the count.
    """
    others = lines.select("saleid", F.col("bookid").alias("other_bookid"))
    pairs = lines.join(others, "saleid").where("bookid < other_bookid")
    pairs = dealt(pairs, "bookid", "other_bookid", rows=2 * rows).groupBy("bookid", "other_bookid").agg(
        F.count(F.lit(1)).alias("together"))
    return pairs.select(F.inline(F.array(
        F.struct("bookid", "other_bookid", "together"),
        F.struct(F.col("other_bookid").alias("bookid"), F.col("bookid").alias("other_bookid"), "together"))))


def also_bought_books(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each book, the ``k`` books that share most sales with it, for its page in the shop."""
    t = Tables(spark, data_dir)
    rows = t.sale_items.count()
    lines = t.sale_items.select("saleid", "bookid").where(F.col("bookid").isNotNull())
    # Few lines name a book that does not exist.  With these ids stored, Spark knows their size
    # and sends a short list to the lines, instead of shuffling every line to its book.
    unknown = stored(lines.select("bookid").distinct().join(
        t.books.select(F.col("id").alias("bookid")), "bookid", "left_anti"), "unknown-books")
    lines = dealt(lines.join(unknown, "bookid", "left_anti"), "saleid", rows=rows).distinct().join(
        t.book_sales.select(F.col("id").alias("saleid")), "saleid", "left_semi")
    titles = t.books.select(F.col("id").alias("other_bookid"), "title")
    order = Window.partitionBy("bookid").orderBy(F.desc("together"), "other_bookid")
    first = bought_together(lines, rows).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return first.join(titles, "other_bookid").select(
        "bookid", "rank", "other_bookid", "title", "together")


# ---------------------------------------------------------------- recommendations


def purchases(t: Tables) -> DataFrame:
    """Distinct (saleid, customerid, ordered, bookid) of dated sales whose customer and book are known."""
    sales = t.book_sales.where(F.col("ordered").isNotNull()).select(F.col("id").alias("saleid"), "customerid", "ordered")
    sales = sales.join(t.shop_customers.select(F.col("id").alias("customerid")), "customerid", "left_semi")
    lines = t.sale_items.select("saleid", "bookid").distinct()
    return lines.join(t.books.select(F.col("id").alias("bookid")), "bookid", "left_semi").join(sales, "saleid")


def companions(past: DataFrame) -> DataFrame:
    """(bookid, other_bookid, pull): books that share clearly more sales than chance explains, either way round."""
    lines = past.select("saleid", "bookid")
    sales = lines.groupBy("bookid").agg(F.count(F.lit(1)).alias("sales"))
    all_sales = lines.agg(F.count_distinct("saleid").alias("all_sales"))
    # One shared sale is never beyond chance; most pairs have no more, and end here.
    near = bought_together(lines, lines.count()).where("together > 1").join(sales, "bookid").join(
        sales.select(F.col("bookid").alias("other_bookid"), F.col("sales").alias("other_sales")), "other_bookid")
    chance = F.col("sales") * F.col("other_sales") / F.col("all_sales")
    return near.crossJoin(F.broadcast(all_sales)).withColumn("beyond", F.col("together") - chance).where(
        F.col("beyond") >= 1 + EVIDENCE * F.sqrt(chance)).select(
        "bookid", "other_bookid", (F.col("beyond") / (F.col("sales") + CAUTION)).alias("pull"))


def _popular_unowned(owned: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """(customerid, books): the ``k`` most popular books that each customer lacks, which pull by popularity only.

    They are among the first places, ``k`` more than the busiest customer owns
    books, so those few places are all that is joined.
    """
    most = owned.groupBy("customerid").count().agg(F.max("count")).first()[0] or 0
    top = F.broadcast(ranked.where(F.col("place") <= most + k))
    taken = owned.join(top, "bookid", "left").groupBy("customerid").agg(F.collect_list("place").alias("taken"))
    places = F.sequence(F.lit(1).cast("long"), F.size("taken").cast("long") + k)
    free = taken.select("customerid", F.explode(F.slice(F.array_except(places, "taken"), 1, k)).alias("place"))
    return free.join(top, "place").groupBy("customerid").agg(
        F.collect_list(F.struct("bookid", "buyers", F.lit(0.0).alias("pull"))).alias("books"))


def _listed_books(near: DataFrame, owned: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Score candidates per customer: companions of owned books, and popular books to fill the list.

    Every book that shares clearly more sales with an owned one than chance
    explains (``near``) adds to a score; what popularity explains is in the
    popular list.

    Customers are dealt into blocks.  A block gets the companions of a book once,
    beside all its customers who own the book, and only there does each customer
    meet each companion: those are far more rows than purchases.
    """
    buyers = owned.groupBy("bookid").agg(F.count(F.lit(1)).alias("buyers"))
    ranked = stored(row_numbers(books.join(buyers, "bookid", "left").na.fill(0, ["buyers"]),
                                [("buyers", False), ("bookid", True)], "place"), "popular-books")
    customers = owned.agg(F.count_distinct("customerid")).first()[0]
    pulls = near.join(ranked, "bookid").agg(F.sum("buyers")).first()[0] or 0
    blocks = max(math.ceil((pulls + owned.count()) / BLOCK_ROWS), 1)
    block = F.pmod(F.xxhash64("customerid"), F.lit(blocks)).cast("int").alias("block")

    # A book stands first in its own list, without a pull: its owners are not to be offered it.
    lists = near.join(ranked.select(F.col("bookid").alias("other_bookid"), "buyers"), "other_bookid").groupBy("bookid").agg(
        F.collect_list(F.struct(F.col("other_bookid").alias("bookid"), "buyers", "pull")).alias("others"))
    itself = F.array(F.struct("bookid", F.lit(0).cast("long").alias("buyers"), F.lit(None).cast("double").alias("pull")))
    owners = dealt(owned.select(block, "bookid", "customerid"), "block", "bookid").groupBy("block", "bookid").agg(
        F.collect_list("customerid").alias("customers"))
    pulled = owners.join(lists, "bookid", "left").select(
        "block", "customers", F.concat(itself, F.coalesce("others", F.array())).alias("books"))
    popular = _popular_unowned(owned, ranked, k).select(block, F.array("customerid").alias("customers"), "books")

    met = pulled.union(popular).repartitionById(blocks, "block").select("block", "customers", F.inline("books")).select(
        "block", F.explode("customers").alias("customerid"), "bookid", "buyers", "pull")
    scored = met.groupBy("block", "customerid", "bookid").agg(
        F.max("buyers").alias("buyers"), F.sum("pull").alias("pull"), F.max(F.isnull("pull")).alias("owned")).where("not owned")
    scored = scored.withColumn("score", F.col("buyers") / F.lit(customers) + F.col("pull"))
    order = Window.partitionBy("block", "customerid").orderBy(F.desc("score"), "bookid")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "customerid", "rank", "bookid", "score")


def recommendation_hits(listed: DataFrame, owned: DataFrame, later: DataFrame, books: DataFrame) -> DataFrame:
    """One row: books listed, how many of them were bought later, and how many a random choice would have hit."""
    new = later.join(owned, ["customerid", "bookid"], "left_anti")
    per = listed.groupBy("customerid").agg(F.count(F.lit(1)).alias("listed"))
    per = per.join(owned.groupBy("customerid").agg(F.count(F.lit(1)).alias("owned")), "customerid").join(
        new.groupBy("customerid").agg(F.count(F.lit(1)).alias("later")), "customerid", "left").join(
        listed.join(new, ["customerid", "bookid"]).groupBy("customerid").agg(F.count(F.lit(1)).alias("hits")),
        "customerid", "left")
    size = books.agg(F.count(F.lit(1)).alias("books"))
    chance = F.col("listed") * F.col("later") / (F.col("books") - F.col("owned"))
    return per.crossJoin(F.broadcast(size)).agg(
        F.sum("listed").alias("listed"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
        F.coalesce(F.sum(chance), F.lit(0.0)).alias("hits_by_chance"))


def recommend_books(spark: SparkSession, data_dir: str, k: int = 10, as_of: dt.datetime = DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """The ``k`` unbought books each customer is likeliest to buy next, learnt from sales before ``as_of``.

    Writes the lists and a one-row report of how many listed books were bought
    from ``as_of`` on (``recommendation_hits``) under ``out_dir``.
    """
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "recommend_books")
    books = t.books.select(F.col("id").alias("bookid"))
    known = snapshot(purchases(t), f"{out}/purchases")
    before = F.col("ordered") < wall_clock(as_of)
    owned = snapshot(known.where(before).select("customerid", "bookid").distinct(), f"{out}/owned")
    near = snapshot(companions(known.where(before)), f"{out}/companions")
    listed = snapshot(_listed_books(near, owned, books, k), f"{out}/recommendations")
    later = known.where(~before).select("customerid", "bookid").distinct()
    recommendation_hits(listed, owned, later, books).write.mode("overwrite").parquet(f"{out}/report")
    return listed


# ---------------------------------------------------------------- returning customers

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customerid, date_trunc('month', ordered) AS month FROM book_sales WHERE ordered IS NOT NULL),
f AS (SELECT customerid, min(month) AS first FROM m GROUP BY 1),
n AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(datediff('month', first, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS active, count(*) / any_value(cohort_size)::DOUBLE AS retention
FROM m JOIN f USING (customerid) JOIN n USING (first) GROUP BY first, month
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers grouped by the month of their first sale, and how many of them bought in each month since.

    A customer's months are one small set, so one shuffle of the sales is enough.
    """
    sales = Tables(spark, data_dir).book_sales.where(F.col("ordered").isNotNull())
    month = F.year("ordered") * 12 + F.month("ordered") - 1
    months = sales.groupBy("customerid").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy(
        "first", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.first("active").over(Window.partitionBy("first").orderBy("month"))
    year = F.floor(F.col("first") / 12).cast("int")
    return active.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", year, F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


# ---------------------------------------------------------------- contacts

CUSTOMER_MAILING_LIST_SQL = """
SELECT email, id, givenname, familyname FROM (
  SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, id, givenname, familyname,
         row_number() OVER (PARTITION BY lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY registered DESC, id DESC) AS n
  FROM shop_customers
  WHERE spam IS NOT TRUE AND lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) NOT IN ('vic', 'qld'))
WHERE n = 1 AND email <> ''
"""


def customer_mailing_list(spark: SparkSession, data_dir: str,
                          excluded_states: Sequence[str | None] = ("VIC", "QLD")) -> DataFrame:
    """One customer per email address, without spam accounts and excluded states.

    As in SQL's NOT IN, a NULL among the excluded states leaves nobody: no
    state is then known to be outside the list.
    """
    excluded = [None if s is None else s.strip().lower() for s in excluded_states]
    c = Tables(spark, data_dir).shop_customers.withColumn("email", match_key(F.col("email")))
    c = c.where((F.col("email") != "") & ~F.coalesce("spam", F.lit(False)))
    if excluded:
        c = c.where(~match_key(F.col("state")).isin(excluded))
    latest = F.max_by(F.struct("id", "givenname", "familyname"), F.struct("registered", "id"))
    return c.groupBy("email").agg(latest.alias("_c")).select("email", "_c.*")


SHARED_CONTACT_VALUES_SQL = """
WITH v AS (SELECT 'email' AS column_name, email AS value FROM shop_customers
           UNION ALL SELECT 'phone', phone FROM shop_customers)
SELECT column_name, value, count(*) AS customers, value IS NOT NULL AS breaks_rule
FROM v GROUP BY column_name, value HAVING count(*) >= 2
"""


def shared_contact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails and phones held by several customers, the missing ones as a group of their own.

    Only values break a unique rule; missing ones do not collide under it.
    """
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("email", "phone")]
    values = Tables(spark, data_dir).shop_customers.select(F.inline(F.array(*fields)))
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers")).where(
        "customers >= 2").withColumn("breaks_rule", F.col("value").isNotNull())


# ---------------------------------------------------------------- merged accounts

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT *, CASE WHEN givenname IS NULL OR familyname IS NULL THEN id
                          ELSE min(id) OVER (PARTITION BY givenname, familyname) END AS kept FROM shop_customers),
s AS (SELECT c.kept, count(*) AS sales FROM book_sales b JOIN c ON c.id = b.customerid GROUP BY 1),
o AS (SELECT *, row_number() OVER (PARTITION BY kept ORDER BY town IS NOT NULL DESC, registered DESC, id DESC) AS a,
             row_number() OVER (PARTITION BY kept ORDER BY vip_status IS NOT NULL DESC, registered DESC, id DESC) AS v FROM c)
SELECT kept AS id, any_value(givenname) AS givenname, any_value(familyname) AS familyname, count(*) AS merged,
       first(email ORDER BY registered DESC, id DESC) FILTER (WHERE email IS NOT NULL) AS email,
       first(phone ORDER BY registered DESC, id DESC) FILTER (WHERE phone IS NOT NULL) AS phone,
       first(dob ORDER BY registered DESC, id DESC) FILTER (WHERE dob IS NOT NULL) AS dob,
       first(spam ORDER BY registered DESC, id DESC) FILTER (WHERE spam IS NOT NULL) AS spam,
       first(height ORDER BY registered DESC, id DESC) FILTER (WHERE height IS NOT NULL) AS height,
       max(street) FILTER (WHERE a = 1) AS street, max(town) FILTER (WHERE a = 1) AS town,
       max(state) FILTER (WHERE a = 1) AS state, max(postcode) FILTER (WHERE a = 1) AS postcode,
       max(vip_status) FILTER (WHERE v = 1 AND vip_status IS NOT NULL) AS vip_status,
       max(vip_discount) FILTER (WHERE v = 1 AND vip_status IS NOT NULL) AS vip_discount,
       min(registered) AS registered, coalesce(any_value(s.sales), 0) AS sales
FROM o LEFT JOIN s USING (kept) GROUP BY kept
"""


def merged_ids(customers: DataFrame) -> DataFrame:
    """(id, kept_id): the smallest id among customers of exactly the same given and family name."""
    named = F.col("givenname").isNotNull() & F.col("familyname").isNotNull()
    c = customers.select("id", "givenname", "familyname")
    heads = c.where(named).groupBy("givenname", "familyname").agg(F.min("id").alias("kept_id"))
    return c.where(named).join(heads, ["givenname", "familyname"]).select("id", "kept_id").union(
        c.where(~named).select("id", "id"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers of the same name into the one with the smallest id, and move their sales there.

    Each detail comes from the latest-registered account that has it; address
    and VIP data stay together.  Writes ``merged_ids``, ``book_sales`` and
    ``customers`` under ``out_dir`` and returns the merged customers.
    """
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "merge_duplicate_customers")
    c = t.shop_customers
    ids = snapshot(merged_ids(c), f"{out}/merged_ids")
    owners = ids.withColumnRenamed("id", "customerid")
    sales = t.book_sales.join(owners, "customerid", "left").withColumn("customerid", F.coalesce("kept_id", "customerid"))
    sales = snapshot(sales.select(*t.book_sales.columns), f"{out}/book_sales")

    def latest(value: str):
        return F.max_by(value, F.when(F.col(value).isNotNull(), F.struct("registered", "id"))).alias(value)

    def together(present: str, *columns: str):
        return F.max_by(F.struct(*columns), F.struct(F.col(present).isNotNull(), "registered", "id"))

    vip = F.when(F.col("vip_status").isNotNull(), F.col("vip_discount")).alias("vip_discount")
    merged = c.withColumn("vip_discount", vip).join(ids, "id").groupBy("kept_id").agg(
        F.min("givenname").alias("givenname"), F.min("familyname").alias("familyname"),
        F.count(F.lit(1)).alias("merged"), *[latest(v) for v in ("email", "phone", "dob", "spam", "height")],
        together("town", "street", "town", "state", "postcode").alias("_address"),
        together("vip_status", "vip_status", "vip_discount").alias("_vip"), F.min("registered").alias("registered"))
    counts = sales.groupBy(F.col("customerid").alias("kept_id")).agg(F.count(F.lit(1)).alias("sales"))
    return snapshot(merged.join(counts, "kept_id", "left").select(
        F.col("kept_id").alias("id"), "givenname", "familyname", "merged", "email", "phone", "dob", "spam", "height",
        "_address.*", "_vip.*", "registered", F.coalesce("sales", F.lit(0)).alias("sales")), f"{out}/customers")
