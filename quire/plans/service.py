"""Jobs for the people who serve customers: recent orders, parcels, recalls and user accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import wall_clock
from quire.functions.text import match_key, strip
from quire.operators.changes import apply_defaults, update_where
from quire.operators.components import components
from quire.operators.lookups import look_up
from quire.operators.ordered import row_numbers
from quire.operators.quality import broken_rules
from quire.session import run_dir, stored
from quire.sources.tables import SCHEMAS, Tables
from quire.sources.writers import replace_partitions, write_interleaved

# ---------------------------------------------------------------- recent sales

CUSTOMER_RECENT_SALES_SQL = """
WITH s AS (SELECT customerid, CAST(row_number() OVER (PARTITION BY customerid ORDER BY ordered DESC, id DESC) AS INTEGER) AS rank,
                  id AS saleid, ordered, shipped, total FROM book_sales WHERE ordered IS NOT NULL)
SELECT c.id AS customerid, rank, saleid, ordered, shipped, total
FROM shop_customers c LEFT JOIN s ON s.customerid = c.id AND s.rank <= 3
"""


def customer_recent_sales(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` latest dated sales of every customer; a customer without any gets one row of NULLs.

    Every task keeps only its own ``k`` latest of a customer before the shuffle,
    so a customer with a large share of all sales costs no more than others.
    """
    t = Tables(spark, data_dir)
    latest = Window.partitionBy("customerid").orderBy(F.col("ordered").desc(), F.col("saleid").desc())
    sales = t.book_sales.where(F.col("ordered").isNotNull()).withColumnRenamed("id", "saleid").withColumn(
        "rank", F.row_number().over(latest)).where(F.col("rank") <= k)
    return t.shop_customers.select(F.col("id").alias("customerid")).join(sales, "customerid", "left").select(
        "customerid", "rank", "saleid", "ordered", "shipped", "total")


# ---------------------------------------------------------------- parcels

PACKING_LIST_SQL = """
SELECT l.id, l.saleid, l.bookid, b.title, l.quantity, s.customerid, c.givenname, c.familyname, c.street, c.town, c.state, c.postcode
FROM (SELECT DISTINCT * FROM sale_items WHERE quantity >= 1) l JOIN book_sales s ON s.id = l.saleid AND s.shipped IS NULL
LEFT JOIN books b ON b.id = l.bookid LEFT JOIN shop_customers c ON c.id = s.customerid
"""

ADDRESS = ["givenname", "familyname", "street", "town", "state", "postcode"]


def packing_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What to pack for every sale not yet shipped: one row a line, with the book's title and the address.

    An unknown book or customer leaves NULLs.  An id that names two of them stops
    the job, so that no parcel goes to a guessed address.  Lines without a
    positive quantity are set aside in ``out_dir`` under ``set_aside``.
    """
    t, out = Tables(spark, data_dir), out_dir or run_dir(spark, "packing_list")
    waiting = t.book_sales.where(F.col("shipped").isNull()).select(F.col("id").alias("saleid"), "customerid")
    lines = t.sale_items.join(waiting, "saleid").dropDuplicates(["id"]).select("id", "saleid", "bookid", "quantity", "customerid")
    checked = lines.withColumn("part", F.when(F.col("quantity") >= 1, "to_pack").otherwise("set_aside"))
    checked.write.partitionBy("part").parquet(f"{out}/lines")
    rows = spark.read.schema(checked.schema).parquet(f"{out}/lines").where(F.col("part") == "to_pack").drop("part")
    rows = look_up(rows, "bookid", t.books, "id", {"title": "title"}, "book id")
    rows = look_up(rows, "customerid", t.shop_customers, "id", {c: c for c in ADDRESS}, "customer id")
    return rows.select("id", "saleid", "bookid", "title", "quantity", "customerid", *ADDRESS)


# ---------------------------------------------------------------- recalls

RECALL_BOOK_BUYERS_SQL = """
SELECT s.customerid, any_value(c.email) AS email, any_value(c.phone) AS phone, count(DISTINCT s.id) AS sales,
       CAST(sum(l.quantity) AS BIGINT) AS quantity, max(s.ordered) AS last_ordered
FROM (SELECT DISTINCT * FROM sale_items WHERE bookid = 17) l JOIN book_sales s ON s.id = l.saleid
LEFT JOIN shop_customers c ON c.id = s.customerid GROUP BY 1
"""


def store_lines_for_lookups(spark: SparkSession, data_dir: str, path: str, partitions: int | None = None) -> None:
    """Store the sale lines so that those of one book, and those of one sale, are read without most of the table."""
    write_interleaved(Tables(spark, data_dir).sale_items, ["saleid", "bookid"], path, partitions)


def recall_book_buyers(spark: SparkSession, data_dir: str, bookid: int = 17, lines: str | None = None) -> DataFrame:
    """Every customer who bought a recalled book, with contact details, number of sales and of copies.

    ``lines`` names sale lines stored by ``store_lines_for_lookups``; without it
    they are stored first.  A buyer who is no longer a customer is listed without details.
    """
    t = Tables(spark, data_dir)
    if lines is None:
        lines = f"{run_dir(spark, 'recall_book_buyers')}/lines"
        store_lines_for_lookups(spark, data_dir, lines)
    sold = spark.read.schema(SCHEMAS["sale_items"]).parquet(lines).where(F.col("bookid") == bookid)
    per_sale = sold.dropDuplicates(["id"]).groupBy("saleid").agg(F.sum("quantity").alias("quantity"))
    buyers = per_sale.join(t.book_sales.withColumnRenamed("id", "saleid"), "saleid").groupBy("customerid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.max("ordered").alias("last_ordered"))
    contacts = t.shop_customers.select(F.col("id").alias("customerid"), "email", "phone")
    return buyers.join(contacts, "customerid", "left").select(
        "customerid", "email", "phone", "sales", "quantity", "last_ordered")


# ---------------------------------------------------------------- accounts

NEEDED = ["givenname", "familyname", "phone"]


def open_user_accounts(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = dt.datetime(2025, 1, 1),
                       out_dir: str | None = None) -> DataFrame:
    """Open a numbered user account for every customer with a complete name and a phone.

    ``out_dir`` gets the table ``users``, the customers ``refused`` with the
    columns they lack in ``missing``, and a ``report`` of how many customers lack
    each column, counted while the customers are written.
    """
    out, customers = out_dir or run_dir(spark, "open_user_accounts"), Tables(spark, data_dir).shop_customers
    lacking = F.transform(broken_rules([(c, "not_null", F.col(c).isNotNull()) for c in NEEDED]), lambda r: r["column_name"])
    counted = Observation("missing columns")
    checked = customers.select("id", *NEEDED, lacking.alias("missing")).observe(
        counted, *[F.count_if(F.col(c).isNull()).alias(c) for c in NEEDED], F.count(F.lit(1)).alias("customers"))
    checked = checked.withColumn("accepted", F.size("missing") == 0)
    checked.write.partitionBy("accepted").parquet(f"{out}/customers")
    spark.createDataFrame(list(counted.get.items()), "rule string, rows long").write.parquet(f"{out}/report")

    written = spark.read.schema(checked.schema).parquet(f"{out}/customers")
    written.where(~F.col("accepted")).drop("accepted").write.parquet(f"{out}/refused")
    accounts = written.where("accepted").select(
        F.col("id").alias("customerid"), F.col("givenname").alias("first_name"), F.col("familyname").alias("last_name"), "phone")
    accounts = apply_defaults(row_numbers(accounts, [("customerid", True)], "id"), {"created_at": wall_clock(loaded_at)})
    accounts.select("customerid", "id", "first_name", "last_name", "created_at", "phone").write.parquet(f"{out}/users")
    return spark.read.parquet(f"{out}/users")


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts that belong together through a shared name, email or phone, also by way of others.

    Customers that share a value are linked to the first of them, not to one
    another, so a phone that very many give adds one link for each.
    """
    customers = stored(Tables(spark, data_dir).shop_customers.select(
        "id", "givenname", "familyname", match_key(F.col("email")).alias("email"), strip(F.col("phone")).alias("phone")), "accounts")

    def shared(*columns: str) -> DataFrame:
        given = customers.dropna(subset=list(columns)).select("id", *columns)
        if columns != ("givenname", "familyname"):
            given = given.where(F.col(columns[0]) != "")
        first = given.groupBy(*columns).agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
        return given.join(first, list(columns)).select(F.col("id").alias("a"), "b")

    links = shared("givenname", "familyname").union(shared("email")).union(shared("phone"))
    found = customers.select("id").join(components(links, "linked-accounts"), F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))
    found = stored(found, "linked-accounts")
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return found.join(sizes, "group_id").select("id", "group_id", "accounts")


# ---------------------------------------------------------------- shipping backlog

SHIP_BACKLOG_SQL = """
SELECT id, customerid, ordered, CASE WHEN shipped IS NULL AND strftime(ordered, '%Y-%m') IN ('2024-11', '2024-12')
       THEN DATE '2025-01-02' ELSE shipped END AS shipped, total FROM book_sales
"""

SALES_BY_MONTH = f"{SCHEMAS['book_sales']}, month string"


def mark_shipped(spark: SparkSession, folder: str, months: tuple[str, ...], day: dt.date) -> None:
    """Mark the unshipped sales of some ``months`` (``2024-12``) as shipped on ``day``, in a table stored by month.

    Only months that have such sales are written again; the files of all others
    stay as they are.  Run it again after a failure: nothing is marked twice.
    """
    sales = spark.read.schema(SALES_BY_MONTH).parquet(folder).where(F.col("month").isin(*months))
    waiting = F.col("shipped").isNull()
    touched = [r.month for r in sales.where(waiting).select("month").distinct().collect()]  # at most those asked for
    if touched:
        marked = update_where(sales.where(F.col("month").isin(touched)), {"shipped": F.lit(day)}, waiting)
        replace_partitions(stored(marked, "marked-sales"), folder, "month", SALES_BY_MONTH)


def ship_backlog(spark: SparkSession, data_dir: str, months: tuple[str, ...] = ("2024-11", "2024-12"),
                 day: dt.date = dt.date(2025, 1, 2), folder: str | None = None) -> DataFrame:
    """All sales after the warehouse has sent off what was left of some months, stored by month in ``folder``."""
    folder = folder or run_dir(spark, "ship_backlog")
    sales = Tables(spark, data_dir).book_sales
    replace_partitions(sales.withColumn("month", F.date_format("ordered", "yyyy-MM")), folder, "month", SALES_BY_MONTH)
    mark_shipped(spark, folder, months, day)
    return spark.read.schema(SALES_BY_MONTH).parquet(folder).drop("month")
