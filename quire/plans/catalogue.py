"""Book catalogue jobs: genre lists, price reports, pages, top sellers, author joins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import capitalised, join_present, list_items
from quire.operators.ordered import running, section
from quire.operators.series import dense_histogram
from quire.plans.sales import distinct_lines
from quire.session import dealt
from quire.sources.tables import Tables

# DuckDB form of "genre items": split on commas, trim white space, drop empty items.
_GENRE_ITEMS = "list_filter(list_transform(string_split(genres, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')"

# ---------------------------------------------------------------- genres

BOOK_GENRE_ROWS_SQL = f"""
SELECT id AS bookid, CAST(unnest(range(1, len(arr) + 1)) AS INTEGER) AS position, unnest(arr) AS genre
FROM (SELECT id, {_GENRE_ITEMS} AS arr FROM books WHERE genres IS NOT NULL)
"""


def book_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty genre item of each book, with its 1-based position."""
    b = Tables(spark, data_dir).books
    return b.select(F.col("id").alias("bookid"), F.posexplode(list_items(F.col("genres"))).alias("p", "genre")).select(
        "bookid", (F.col("p") + 1).cast("int").alias("position"), "genre")


def normalised_genres(genres):
    """Distinct genre items, first letter upper and the rest lower, sorted."""
    return F.array_sort(F.array_distinct(F.transform(list_items(genres), lambda g: capitalised(g))))


GENRE_LISTS_SQL = f"""
WITH g AS (SELECT id, list_sort(list_distinct(list_transform({_GENRE_ITEMS}, lambda x: upper(left(x, 1)) || lower(substr(x, 2)))))
                      AS arr FROM books)
SELECT id AS bookid, array_to_string(arr, ', ') AS genres, CAST(len(arr) AS INTEGER) AS genre_count
FROM g WHERE len(arr) > 0
"""


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per book with its distinct genres in title case, sorted and joined."""
    b = Tables(spark, data_dir).books.select("id", normalised_genres(F.col("genres")).alias("g"))
    return b.where(F.size("g") > 0).select(
        F.col("id").alias("bookid"), F.array_join("g", ", ").alias("genres"), F.size("g").cast("int").alias("genre_count"))


BOOKS_WITH_AUTHORS_AND_GENRES_SQL = f"""
WITH g AS (SELECT id, title, authorid,
                  list_sort(list_distinct(list_transform({_GENRE_ITEMS}, lambda x: upper(left(x, 1)) || lower(substr(x, 2))))) AS arr
           FROM books)
SELECT g.id, g.title, CASE WHEN a.id IS NOT NULL THEN concat_ws(' ', a.givenname, a.familyname) END AS author,
       array_to_string(arr, ', ') AS genres
FROM g LEFT JOIN authors a ON a.id = g.authorid WHERE len(arr) > 0
"""


def books_with_authors_and_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books having a genre, with author name and normalised genre list."""
    t = Tables(spark, data_dir)
    b = t.books.select("id", "title", "authorid", normalised_genres(F.col("genres")).alias("g")).where(F.size("g") > 0)
    a = t.authors.select(F.col("id").alias("authorid"),
                         join_present(" ", F.col("givenname"), F.col("familyname")).alias("author"))
    return b.join(a, "authorid", "left").select("id", "title", "author", F.array_join("g", ", ").alias("genres"))


def sold_per_book(items: DataFrame) -> DataFrame:
    """Quantity sold per bookid over distinct lines; NULL quantities ignored.

    Partial aggregation combines a bestseller's lines map-side, so the hot
    book never reaches one task as raw lines."""
    return distinct_lines(items).groupBy("bookid").agg(F.sum("quantity").alias("sold"))


TAG_BESTSELLERS_SQL = f"""
WITH sold AS (SELECT bookid, sum(quantity) AS sold FROM (SELECT DISTINCT * FROM sale_items) GROUP BY bookid),
b AS (SELECT id, coalesce({_GENRE_ITEMS}, []) AS arr FROM books)
SELECT b.id, CASE WHEN s.sold >= 100 AND NOT list_contains(b.arr, 'Bestseller')
                  THEN list_append(b.arr, 'Bestseller') ELSE b.arr END AS tags
FROM b LEFT JOIN sold s ON s.bookid = b.id
"""


def tag_bestsellers(spark: SparkSession, data_dir: str, min_quantity: int = 100) -> DataFrame:
    """Append the genre tag Bestseller to books that sold at least ``min_quantity``, unless present."""
    t = Tables(spark, data_dir)
    b = t.books.select("id", F.coalesce(list_items(F.col("genres")), F.array().cast("array<string>")).alias("tags"))
    s = sold_per_book(t.sale_items).withColumnRenamed("bookid", "id")
    add = (F.col("sold") >= min_quantity) & ~F.array_contains("tags", "Bestseller")
    return b.join(s, "id", "left").select(
        "id", F.when(add, F.array_append("tags", F.lit("Bestseller"))).otherwise(F.col("tags")).alias("tags"))


TOP_SELLING_BOOKS_SQL = """
WITH sold AS (SELECT bookid, coalesce(sum(quantity), 0) AS sold FROM (SELECT DISTINCT * FROM sale_items) GROUP BY bookid),
r AS (SELECT bookid, sold, CAST(rank() OVER (ORDER BY sold DESC) AS INTEGER) AS rank FROM sold)
SELECT r.bookid, b.title, CAST(r.sold AS BIGINT) AS sold, r.rank FROM r LEFT JOIN books b ON b.id = r.bookid
WHERE r.rank <= 10
"""


def top_selling_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The books whose quantity sold ranks within the top ``k``, ties at the boundary kept.

    A distributed top-k finds the k-th largest amount; every book at or above
    it is kept, and ranks come from the (at most k) distinct amounts kept.
    """
    t = Tables(spark, data_dir)
    sold = sold_per_book(t.sale_items).select("bookid", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
    threshold = sold.orderBy(F.col("sold").desc()).limit(k).agg(F.min("sold").alias("_min"))
    kept = sold.join(F.broadcast(threshold), F.col("sold") >= F.col("_min")).drop("_min")
    levels = kept.groupBy("sold").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col("sold").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("sold", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    out = kept.join(F.broadcast(ranks), "sold").where(F.col("rank") <= k)
    titles = t.books.select(F.col("id").alias("bookid"), "title")
    return out.join(titles, "bookid", "left").select("bookid", "title", "sold", "rank")


# ---------------------------------------------------------------- prices

PRICE_LIST_SQL = """
SELECT b.id, b.title,
       CASE WHEN a.familyname IS NOT NULL THEN concat_ws(' ', a.givenname, a.othernames, a.familyname) END AS author,
       b.price, CAST(round(b.price * 0.10, 2) AS DECIMAL(12,2)) AS tax,
       CAST(b.price + round(b.price * 0.10, 2) AS DECIMAL(12,2)) AS gross
FROM books b LEFT JOIN authors a ON a.id = b.authorid WHERE b.price IS NOT NULL
"""


def price_list(spark: SparkSession, data_dir: str, rate: float | int | str = 10) -> DataFrame:
    """Priced books with author name, tax at ``rate`` percent (rounded half up) and gross price."""
    t = Tables(spark, data_dir)
    r = F.lit(str(Decimal(str(rate)))).cast("decimal(9,4)")
    a = t.authors.select(
        F.col("id").alias("authorid"),
        F.when(F.col("familyname").isNotNull(),
               join_present(" ", F.col("givenname"), F.col("othernames"), F.col("familyname"))).alias("author"))
    b = t.books.where(F.col("price").isNotNull()).join(a, "authorid", "left")
    tax = F.round(F.col("price") * r / 100, 2).cast("decimal(12,2)")
    return b.select("id", "title", "author", "price", tax.alias("tax"),
                    (F.col("price") + tax).cast("decimal(12,2)").alias("gross"))


PRICE_BANDS_SQL = """
SELECT CASE WHEN price < 13 THEN 'cheap' WHEN price <= 17 THEN 'reasonable' WHEN price IS NOT NULL THEN 'expensive' END AS band,
       count(*) AS books, avg(CAST(price AS DOUBLE)) AS mean_price
FROM books GROUP BY 1
"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books and mean price per price band (cheap under 13, reasonable up to 17, expensive above)."""
    b = Tables(spark, data_dir).books
    p = F.col("price")
    band = F.when(p < 13, "cheap").when(p <= 17, "reasonable").when(p.isNotNull(), "expensive")
    return b.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("books"), F.avg(p.cast("double")).alias("mean_price"))


BOOK_PRICE_SUMMARY_SQL = """
SELECT count(*) AS books, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price, count(DISTINCT authorid) AS authors,
       min(published) AS earliest, max(published) AS latest
FROM books
"""


def book_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of catalogue figures: counts, price range and mean, distinct authors, publication span."""
    b = Tables(spark, data_dir).books
    return b.agg(
        F.count(F.lit(1)).alias("books"), F.count("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.count_distinct("authorid").alias("authors"),
        F.min("published").alias("earliest"), F.max("published").alias("latest"),
    )


BOOKS_BELOW_AVERAGE_PRICE_SQL = """
WITH m AS (SELECT avg(CAST(price AS DOUBLE)) AS mean FROM books)
SELECT id, title, price, m.mean - CAST(price AS DOUBLE) AS difference FROM books, m WHERE CAST(price AS DOUBLE) < m.mean
"""


def books_below_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books priced below the mean of all priced books, with the gap to the mean."""
    b = Tables(spark, data_dir).books
    mean = b.agg(F.avg(F.col("price").cast("double")).alias("_mean"))
    p = F.col("price").cast("double")
    return b.crossJoin(F.broadcast(mean)).where(p < F.col("_mean")).select(
        "id", "title", "price", (F.col("_mean") - p).alias("difference"))


BOOK_PRICE_QUARTILES_SQL = """
WITH p AS (SELECT id, price, count(*) OVER (ORDER BY price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
                  count(*) OVER () AS n FROM books WHERE price IS NOT NULL)
SELECT id, price, CAST((c - 1) * 4 // n + 1 AS INTEGER) AS quartile FROM p
"""


def book_price_quartiles(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Priced books in ``buckets`` price buckets that never split equal prices:
    bucket = ((c - 1) * buckets) div N + 1 with c the count of books priced at or below."""
    b = Tables(spark, data_dir).books.where(F.col("price").isNotNull()).select("id", "price")
    levels = b.groupBy("price").agg(F.count(F.lit(1)).alias("_n"))
    cum = running(levels, [("price", True)], {"_c": F.col("_n")}, frame="rows")
    n = levels.agg(F.sum("_n").alias("_total"))
    lv = cum.crossJoin(F.broadcast(n)).select(
        "price", ((((F.col("_c") - 1) * buckets) / F.col("_total")).cast("long") + 1).cast("int").alias("quartile"))
    return b.join(lv, "price").select("id", "price", "quartile")


DEEP_PAGE = 100_000  # rows up to the end of a page that one task may number

BOOK_CATALOGUE_PAGE_SQL = """
SELECT position, id, title, price FROM (
  SELECT row_number() OVER (ORDER BY title, id) AS position, id, title, price FROM books)
WHERE position BETWEEN 40 AND 59
"""


def book_catalogue_page(spark: SparkSession, data_dir: str, offset: int = 39, size: int = 20) -> DataFrame:
    """One catalogue page ordered by title then id: ``size`` rows after skipping ``offset``.

    Near the front, a distributed top-(offset + size) selects the candidate
    rows and only those are numbered.  A deep page is read from the range
    partitions that hold it.
    """
    b = Tables(spark, data_dir).books.select("id", "title", "price")
    if offset + size > DEEP_PAGE:
        return section(b, [("title", True), ("id", True)], offset, size).select("position", "id", "title", "price")
    head = b.orderBy("title", "id").limit(offset + size)
    w = Window.orderBy("title", "id")
    return head.select(F.row_number().over(w).cast("long").alias("position"), "id", "title", "price").where(
        F.col("position") > offset)


PRICE_PAGE_KEEP_TIES_SQL = """
WITH r AS (SELECT price, dense_rank() OVER (ORDER BY price DESC) AS price_rank
           FROM (SELECT DISTINCT price FROM books WHERE price IS NOT NULL))
SELECT b.id, b.price, CAST(r.price_rank AS INTEGER) AS price_rank FROM books b JOIN r ON r.price = b.price
WHERE r.price_rank BETWEEN 1 AND 10
"""


def price_page_keep_ties(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 10) -> DataFrame:
    """Books whose price is among the distinct prices ranked ``lo`` to ``hi`` (highest first)."""
    b = Tables(spark, data_dir).books.where(F.col("price").isNotNull())
    top = b.select("price").distinct().orderBy(F.col("price").desc()).limit(hi)
    ranked = top.select("price", F.row_number().over(Window.orderBy(F.col("price").desc())).cast("int").alias("price_rank"))
    page = ranked.where(F.col("price_rank") >= lo)
    return b.join(F.broadcast(page), "price").select("id", "price", "price_rank")


# ---------------------------------------------------------------- authors

AUTHOR_BOOK_COUNTS_SQL = """
WITH bk AS (SELECT authorid, count(*) AS bn FROM books GROUP BY authorid),
ak AS (SELECT id, count(*) AS an FROM authors GROUP BY id),
j AS (SELECT bk.authorid, bk.bn, ak.id, ak.an FROM bk FULL OUTER JOIN ak ON ak.id = bk.authorid)
SELECT
  CAST(coalesce(sum(bn) FILTER (WHERE authorid IS NOT NULL AND id IS NOT NULL), 0) AS BIGINT) AS matched_books,
  CAST(coalesce(sum(bn) FILTER (WHERE authorid IS NULL AND bn IS NOT NULL), 0) AS BIGINT) AS null_author_books,
  CAST(coalesce(sum(bn) FILTER (WHERE authorid IS NOT NULL AND id IS NULL), 0) AS BIGINT) AS orphan_books,
  CAST(coalesce(sum(an) FILTER (WHERE bn IS NULL), 0) AS BIGINT) AS authors_without_books,
  CAST(coalesce(sum(bn * an), 0) AS BIGINT) AS inner_rows,
  CAST(coalesce(sum(bn * coalesce(an, 1)), 0) AS BIGINT) AS left_rows,
  CAST(coalesce(sum(an * CASE WHEN authorid IS NOT NULL THEN bn ELSE 1 END) FILTER (WHERE an IS NOT NULL), 0) AS BIGINT) AS right_rows,
  CAST(coalesce(sum(coalesce(bn, 1) * coalesce(an, 1)), 0) AS BIGINT) AS full_rows
FROM j
"""


def author_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cardinality of books to authors: matches, unmatched on each side, and the
    sizes of inner, left, right and full joins, from per-key counts (no row-level join)."""
    t = Tables(spark, data_dir)
    bk = t.books.groupBy(F.col("authorid").alias("k")).agg(F.count(F.lit(1)).alias("bn"))
    ak = t.authors.groupBy(F.col("id").alias("k")).agg(F.count(F.lit(1)).alias("an"))
    nulls = bk.where(F.col("k").isNull()).agg(F.sum("bn").alias("nb"))
    j = bk.where(F.col("k").isNotNull()).join(ak, "k", "full")
    both = F.col("bn").isNotNull() & F.col("an").isNotNull()

    def total(e):
        return F.coalesce(F.sum(e), F.lit(0)).cast("long")

    stats = j.agg(
        total(F.when(both, F.col("bn"))).alias("matched_books"),
        total(F.when(F.col("an").isNull(), F.col("bn"))).alias("orphan_books"),
        total(F.when(F.col("bn").isNull(), F.col("an"))).alias("authors_without_books"),
        total(F.when(both, F.col("bn") * F.col("an"))).alias("inner_rows"),
        total(F.when(F.col("bn").isNotNull(), F.col("bn") * F.coalesce("an", F.lit(1)))).alias("_left"),
        total(F.when(F.col("an").isNotNull(), F.col("an") * F.coalesce("bn", F.lit(1)))).alias("right_rows"),
        total(F.coalesce("bn", F.lit(1)) * F.coalesce("an", F.lit(1))).alias("_full"),
    )
    nb = F.coalesce(F.col("nb"), F.lit(0)).cast("long")
    return stats.crossJoin(nulls).select(
        "matched_books", nb.alias("null_author_books"), "orphan_books", "authors_without_books", "inner_rows",
        (F.col("_left") + nb).alias("left_rows"), "right_rows", (F.col("_full") + nb).alias("full_rows"))


AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT id, givenname, familyname FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.authorid = a.id)
"""


def authors_without_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors that no book names (NOT EXISTS: books with NULL author are ignored)."""
    t = Tables(spark, data_dir)
    return t.authors.join(t.books.select(F.col("authorid").alias("id")), "id", "left_anti").select(
        "id", "givenname", "familyname")


AUTHORS_NOT_IN_BOOK_LIST_SQL = """
SELECT id, givenname, familyname FROM authors WHERE id NOT IN (SELECT authorid FROM books)
"""


def authors_not_in_book_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose id is NOT IN the book author ids, with SQL's NULL rule: one NULL
    in the list empties the result.

    Written as an anti join guarded by a one-row NULL count, instead of the
    null-aware anti join, which Spark can only run as a broadcast or a nested loop.
    """
    t = Tables(spark, data_dir)
    nulls = t.books.agg(F.count_if(F.col("authorid").isNull()).alias("_nulls"))
    return (
        t.authors.join(t.books.select(F.col("authorid").alias("id")).distinct(), "id", "left_anti")
        .crossJoin(F.broadcast(nulls)).where(F.col("_nulls") == 0)
        .select("id", "givenname", "familyname")
    )


AUTHOR_BIRTH_YEARS_SQL = """
WITH d AS (SELECT CAST(10 * floor(year(born) / 10) AS INTEGER) AS decade, count(*) AS n FROM authors
           WHERE born IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(range(min(decade), max(decade) + 1, 10)) AS INTEGER) AS decade FROM d)
SELECT s.decade, coalesce(d.n, 0) AS authors FROM s LEFT JOIN d USING (decade)
"""


def author_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors born per decade, with empty decades between the first and last birth counted 0."""
    a = Tables(spark, data_dir).authors
    decades = a.select((F.floor(F.year("born") / 10) * 10).cast("int").alias("decade"))
    return dense_histogram(decades, "decade", 10, "authors")


AUTHOR_CATALOGUE_LISTING_SQL = """
SELECT a.id, a.familyname, count(b.id) AS books, string_agg(b.title, '; ' ORDER BY b.title, b.id) AS titles,
       min(b.published) AS first_published
FROM authors a LEFT JOIN books b ON b.authorid = a.id GROUP BY a.id, a.familyname
"""


def author_catalogue_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author with the number of their books, their titles in title order joined
    by '; ' (NULL with no book) and the year of their first publication."""
    t = Tables(spark, data_dir)
    per_author = t.books.where(F.col("authorid").isNotNull()).groupBy(F.col("authorid").alias("id")).agg(
        F.count(F.lit(1)).alias("books"), F.array_sort(F.collect_list(F.struct("title", "id"))).alias("_t"),
        F.min("published").alias("first_published"))
    return t.authors.select("id", "familyname").join(per_author, "id", "left").select(
        "id", "familyname", F.coalesce("books", F.lit(0)).alias("books"),
        F.array_join(F.transform("_t", lambda x: x["title"]), "; ").alias("titles"), "first_published")


BOOKS_NEVER_SOLD_SQL = """
SELECT b.id, b.title, CASE WHEN a.id IS NOT NULL THEN concat_ws(' ', a.givenname, a.familyname) END AS author, b.published
FROM books b LEFT JOIN authors a ON a.id = b.authorid
WHERE NOT EXISTS (SELECT 1 FROM sale_items l JOIN book_sales s ON s.id = l.saleid WHERE l.bookid = b.id)
"""


def books_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with no line in any existing sale, with author name: a catalogue clean-up list."""
    t = Tables(spark, data_dir)
    sold = t.sale_items.select("saleid", "bookid").join(
        t.book_sales.select(F.col("id").alias("saleid")), "saleid", "left_semi").select(F.col("bookid").alias("id")).distinct()
    a = t.authors.select(F.col("id").alias("authorid"),
                         join_present(" ", F.col("givenname"), F.col("familyname")).alias("author"))
    return t.books.join(sold, "id", "left_anti").join(a, "authorid", "left").select("id", "title", "author", "published")


CUSTOMER_GENRE_AFFINITY_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sale_items),
bought AS (SELECT s.customerid, l.bookid, sum(l.quantity) AS q
           FROM lines l JOIN book_sales s ON s.id = l.saleid WHERE l.quantity IS NOT NULL GROUP BY 1, 2),
total AS (SELECT customerid, sum(q) AS total FROM bought GROUP BY 1),
g AS (SELECT DISTINCT id AS bookid, upper(left(x, 1)) || lower(substr(x, 2)) AS genre
      FROM (SELECT id, unnest({_GENRE_ITEMS}) AS x FROM books)),
per AS (SELECT b.customerid, g.genre, sum(b.q) AS quantity FROM bought b JOIN g USING (bookid) GROUP BY 1, 2),
top AS (SELECT customerid, max(quantity) AS m FROM per GROUP BY 1)
SELECT p.customerid, p.genre, p.quantity,
       CASE WHEN t.total <> 0 THEN p.quantity / CAST(t.total AS DOUBLE) END AS share
FROM per p JOIN top USING (customerid) JOIN total t USING (customerid) WHERE p.quantity = top.m
"""


def customer_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the genre (title case) with the most purchased quantity, ties kept, and its
    share of everything the customer bought.

    Lines are reduced to (customer, book) before meeting the genre rows, so a
    bestseller's many lines become one row per buyer; the per-customer
    maximum is an aggregate joined back, not a window over a hot customer.
    """
    from quire.plans.sales import distinct_lines

    t = Tables(spark, data_dir)
    bought = distinct_lines(t.sale_items).where(F.col("quantity").isNotNull()).join(
        t.book_sales.select(F.col("id").alias("saleid"), "customerid"), "saleid"
    ).groupBy("customerid", "bookid").agg(F.sum("quantity").alias("q"))
    total = bought.groupBy("customerid").agg(F.sum("q").alias("total"))
    genres = t.books.select(F.col("id").alias("bookid"),
                            F.explode(F.array_distinct(F.transform(list_items(F.col("genres")), capitalised)))
                            .alias("genre"))
    per = bought.join(genres, "bookid").groupBy("customerid", "genre").agg(F.sum("q").alias("quantity"))
    top = per.groupBy("customerid").agg(F.max("quantity").alias("_m"))
    return per.join(top, "customerid").where(F.col("quantity") == F.col("_m")).join(total, "customerid").select(
        "customerid", "genre", "quantity",
        F.when(F.col("total") != 0, F.col("quantity") / F.col("total").cast("double")).alias("share"))


REPEAT_BUYERS_PER_BOOK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
b AS (SELECT l.bookid, s.customerid, count(DISTINCT s.id) AS sales
      FROM lines l JOIN book_sales s ON s.id = l.saleid GROUP BY 1, 2)
SELECT bookid, count(*) AS buyers, count(*) FILTER (WHERE sales >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE sales >= 2) / CAST(count(*) AS DOUBLE) AS repeat_share
FROM b GROUP BY bookid
"""


def repeat_buyers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: its buyers, those who bought it in two or more different sales, and their share.

    Lines are dealt by sale, where copies of a line meet; buyers are then
    combined map-side, so a bestseller is never gathered in one task.
    """
    t = Tables(spark, data_dir)
    lines = dealt(t.sale_items.select("saleid", "bookid"), "saleid").join(
        t.book_sales.select(F.col("id").alias("saleid"), "customerid"), "saleid")
    per_buyer = lines.select("bookid", "customerid", "saleid").distinct().groupBy("bookid", "customerid").agg(
        F.count(F.lit(1)).alias("sales"))
    return per_buyer.groupBy("bookid").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("sales") >= 2).alias("repeat_buyers")).select(
        "bookid", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"))


BOOK_PRICE_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT li.id, li.bookid, li.price, s.ordered
           FROM sale_items li JOIN book_sales s ON s.id = li.saleid
           WHERE li.price IS NOT NULL AND s.ordered IS NOT NULL)
SELECT bookid, count(*) AS priced_lines, count(DISTINCT price) AS distinct_prices,
       arg_min(price, (ordered, id)) AS first_price, arg_max(price, (ordered, id)) AS last_price,
       min(price) AS lowest_price, max(price) AS highest_price
FROM l GROUP BY bookid
"""


def book_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: the prices charged on its priced lines of dated sales: how many lines, how
    many distinct prices, the first and last price by order time (then line id), and the range.

    Every figure is an order-free aggregate (``min_by``/``max_by`` on (time,
    id)), so a bestseller's lines combine map-side and no line history is sorted.
    """
    from quire.plans.sales import distinct_lines

    t = Tables(spark, data_dir)
    lines = distinct_lines(t.sale_items).where(F.col("price").isNotNull()).select("id", "saleid", "bookid", "price")
    dated = lines.join(t.book_sales.where(F.col("ordered").isNotNull()).select(F.col("id").alias("saleid"), "ordered"),
                       "saleid")
    when = F.struct("ordered", "id")
    return dated.groupBy("bookid").agg(
        F.count(F.lit(1)).alias("priced_lines"), F.count_distinct("price").alias("distinct_prices"),
        F.min_by("price", when).alias("first_price"), F.max_by("price", when).alias("last_price"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))
