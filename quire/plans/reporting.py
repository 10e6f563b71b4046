"""Reporting tables that join the whole shop: the sales fact table, genres by month, catalogue
search and the demand for film copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.plans.catalogue import normalised_genres
from quire.plans.customers import town_ids
from quire.plans.rentals import RENTAL_CURRENT_STATE_SQL, current_rentals
from quire.session import dealt, materialize, run_dir, stored
from quire.sources.tables import Tables
from quire.sources.writers import replace_table

# ---------------------------------------------------------------- sales fact table

SALES_FACT_TABLE_SQL = """
WITH towns_k AS (SELECT lower(trim(name)) AS n, lower(trim(state)) AS s, lower(trim(postcode)) AS p,
                        min(id) AS townid FROM towns GROUP BY 1, 2, 3),
l AS (SELECT DISTINCT * FROM sale_items)
SELECT l.id, l.saleid, strftime(s.ordered, '%Y-%m') AS month, s.customerid, t.state, n.name AS country, l.bookid,
       b.authorid, l.quantity, coalesce(l.price, CAST(b.price AS DECIMAL(12,2))) AS price,
       CAST(l.quantity * coalesce(l.price, CAST(b.price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS value
FROM l JOIN book_sales s ON s.id = l.saleid AND s.ordered IS NOT NULL JOIN books b ON b.id = l.bookid
JOIN shop_customers c ON c.id = s.customerid
LEFT JOIN towns_k k ON k.n = lower(trim(c.town)) AND k.s = lower(trim(c.state)) AND k.p IS NOT DISTINCT FROM lower(trim(c.postcode))
LEFT JOIN towns t ON t.id = k.townid LEFT JOIN countries n ON n.id = t.countryid
"""

FACT_COLUMNS = ["id", "saleid", "month", "customerid", "state", "country", "bookid", "authorid", "quantity", "price", "value"]


def customer_places(t: Tables) -> DataFrame:
    """(customerid, state, country): where each customer's town lies, NULL where the town is unknown."""
    towns = t.towns.select(F.col("id").alias("townid"), "state", "countryid")
    countries = t.countries.select(F.col("id").alias("countryid"), F.col("name").alias("country"))
    return town_ids(t.shop_customers, t.towns).join(towns, "townid", "left").join(countries, "countryid", "left").select(
        F.col("id").alias("customerid"), "state", "country", F.lit(True).alias("_customer"))


def fact_lines(t: Tables) -> DataFrame:
    """Every distinct sale line with its dimensions, and the reason if it cannot be reported."""
    sales = t.book_sales.select(F.col("id").alias("saleid"), "customerid", "ordered", F.lit(True).alias("_sale")).join(
        customer_places(t), "customerid", "left")
    books = t.books.select(F.col("id").alias("bookid"), "authorid", F.col("price").cast("decimal(12,2)").alias("_price"),
                           F.lit(True).alias("_book"))
    lines = dealt(t.sale_items, "saleid").dropDuplicates(["saleid", "id"])
    reason = (F.when(F.col("_sale").isNull(), "unknown sale").when(F.col("ordered").isNull(), "undated sale")
              .when(F.col("_customer").isNull(), "unknown customer").when(F.col("_book").isNull(), "unknown book"))
    # The books are held, not the lines, so a bestseller's lines are never sorted in one task.
    rows = lines.join(sales, "saleid", "left").join(books.hint("shuffle_hash"), "bookid", "left").withColumn("price", F.coalesce("price", "_price"))
    return rows.withColumn("month", F.date_format("ordered", "yyyy-MM")).withColumn(
        "value", (F.col("quantity") * F.col("price")).cast("decimal(22,2)")).select(*FACT_COLUMNS, reason.alias("reason"))


def sales_fact_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the shop's reporting table of dated sale lines, stored by month, and return it.

    Lines left out are kept beside it, in ``<table>.left_out``, with a reason.  A
    rerun replaces all rows.  They are computed and stored elsewhere first, so a
    run that fails on the way leaves the table as it was.
    """
    path = table or f"{run_dir(spark, 'sales_fact_table')}/sales_fact"
    rows = stored(fact_lines(Tables(spark, data_dir)), "sales_fact_table")
    reported = rows.where(F.col("reason").isNull()).select(*[c for c in FACT_COLUMNS if c != "month"], "month")
    replace_table(reported, path, "month")
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}.left_out")
    return spark.read.schema(reported.schema).parquet(path).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- genres and search

GENRE_REVENUE_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_items),
i AS (SELECT id, regexp_replace(unnest(string_split(genres, ',')), '^\\s+|\\s+$', '', 'g') AS item FROM books),
g AS (SELECT DISTINCT id AS bookid, upper(left(item, 1)) || lower(substr(item, 2)) AS genre FROM i WHERE item <> '')
SELECT genre, strftime(s.ordered, '%Y-%m') AS month, CAST(sum(quantity * price) AS DECIMAL(32,2)) AS revenue
FROM l JOIN book_sales s ON s.id = l.saleid JOIN g USING (bookid) WHERE s.ordered IS NOT NULL GROUP BY 1, 2
"""


def genre_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per genre and month of ordering; a line counts in full for each genre of its book.

    Lines are added up per book and month first, so genres multiply only those few rows.
    """
    t = Tables(spark, data_dir)
    sales = t.book_sales.where(F.col("ordered").isNotNull()).select(
        F.col("id").alias("saleid"), F.date_format("ordered", "yyyy-MM").alias("month"))
    lines = dealt(t.sale_items, "saleid").dropDuplicates(["saleid", "id"]).join(sales, "saleid")
    per_book = lines.groupBy("bookid", "month").agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    genres = t.books.select(F.col("id").alias("bookid"), F.explode(normalised_genres(F.col("genres"))).alias("genre"))
    return per_book.join(genres, "bookid").groupBy("genre", "month").agg(
        F.sum("revenue").cast("decimal(32,2)").alias("revenue"))


CATALOGUE_SEARCH_SQL = """
SELECT b.id, b.title, a.familyname AS author, b.published, b.price
FROM books b LEFT JOIN authors a ON a.id = b.authorid
WHERE b.published BETWEEN 1700 AND 1799 AND (contains(lower(b.title), 'mor') OR contains(lower(a.familyname), 'mor'))
"""


def catalogue_search(spark: SparkSession, data_dir: str, text: str = "mor", from_year: int = 1700,
                     to_year: int = 1799) -> DataFrame:
    """Books of a range of years with ``text``, taken literally, anywhere in the title or the author's family name."""
    t = Tables(spark, data_dir)
    books = t.books.where(F.col("published").between(from_year, to_year))
    authors = t.authors.select(F.col("id").alias("authorid"), F.col("familyname").alias("author"))

    def holds(column: str):
        return F.coalesce(F.contains(F.lower(column), F.lower(F.lit(text))), F.lit(False))

    return books.join(authors, "authorid", "left").where(holds("title") | holds("author")).select(
        "id", "title", "author", "published", "price")


# ---------------------------------------------------------------- film copies

FILM_PEAK_DEMAND_SQL = f"""
WITH r AS ({RENTAL_CURRENT_STATE_SQL}),
o AS (SELECT * FROM r WHERE return_date IS NULL OR return_date > rental_date),
c AS (SELECT a.film_id, a.rental_date, count(DISTINCT b.rental_id) AS n
      FROM o a JOIN o b ON b.film_id = a.film_id AND b.rental_date <= a.rental_date
                       AND (b.return_date IS NULL OR b.return_date > a.rental_date) GROUP BY 1, 2),
p AS (SELECT film_id, n, min(rental_date) AS peak_from,
             row_number() OVER (PARTITION BY film_id ORDER BY n DESC) AS k FROM c GROUP BY film_id, n)
SELECT r.film_id, any_value(f.title) AS title, count(DISTINCT inventory_id) AS copies, coalesce(any_value(p.n), 0) AS peak,
       any_value(p.peak_from) AS peak_from
FROM r LEFT JOIN films f USING (film_id) LEFT JOIN p ON p.film_id = r.film_id AND p.k = 1 GROUP BY r.film_id
"""


def most_at_once(spans: DataFrame, key: str) -> DataFrame:
    """(key, peak, peak_from) over half-open spans (key, begin, end); a NULL end never comes.

    Changes are added up inside each day and then over the days, so one busy
    key is spread over its days instead of one long ordered scan.
    """
    changes = spans.where(F.col("end").isNull() | (F.col("end") > F.col("begin"))).select(key, F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))).where(F.col("at").isNotNull())
    changes = changes.groupBy(key, "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    inside = F.sum("change").over(Window.partitionBy(key, "day").orderBy("at"))
    days = changes.withColumn("inside", inside).groupBy(key, "day").agg(
        F.sum("change").alias("change"), F.min(F.struct((-F.col("inside")).alias("least"), "at")).alias("top"))
    earlier = F.sum("change").over(Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    best = days.withColumn("earlier", F.coalesce(earlier, F.lit(0))).groupBy(key).agg(
        F.min(F.struct((F.col("top.least") - F.col("earlier")).alias("least"), F.col("top.at").alias("at"))).alias("top"))
    return best.select(key, (-F.col("top.least")).alias("peak"), F.col("top.at").alias("peak_from"))


def film_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rentals of each film that ran at the same time, to plan how many copies to stock."""
    t = Tables(spark, data_dir)
    rentals = materialize(current_rentals(t.rentals).select("film_id", "inventory_id", "rental_date", "return_date"))
    copies = rentals.groupBy("film_id").agg(F.count_distinct("inventory_id").alias("copies"))
    peaks = most_at_once(rentals.select("film_id", F.col("rental_date").alias("begin"), F.col("return_date").alias("end")),
                         "film_id")
    return copies.join(peaks, "film_id", "left").join(t.films.select("film_id", "title"), "film_id", "left").select(
        "film_id", "title", "copies", F.coalesce("peak", F.lit(0)).alias("peak"), "peak_from")
