"""Customer, country and employee jobs: normalisation, duplicates, contact texts,
ages, height statistics, VIP listings and maintenance, hierarchies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import calendar_age, completed_years, month_name, wall_clock
from quire.functions.phones import classify_phone
from quire.functions.text import match_key, strip
from quire.operators.changes import add_column, delete_where, update_where
from quire.operators.hierarchy import hierarchy_paths
from quire.operators.ordered import row_numbers
from quire.operators.quality import check_rules
from quire.session import run_dir
from quire.sources.tables import Tables
from quire.sources.writers import snapshot

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# ---------------------------------------------------------------- towns

NORMALIZE_CUSTOMER_TOWNS_SQL = """
WITH towns_k AS (SELECT lower(trim(name)) AS n, lower(trim(state)) AS s, lower(trim(postcode)) AS p,
                        min(id) AS townid FROM towns GROUP BY 1, 2, 3)
SELECT c.id, c.email, c.givenname, c.familyname, c.street, t.townid, c.dob, c.phone, c.spam, c.height,
       c.vip_status, c.vip_discount, c.registered
FROM shop_customers c LEFT JOIN towns_k t
  ON t.n = lower(trim(c.town)) AND t.s = lower(trim(c.state)) AND t.p IS NOT DISTINCT FROM lower(trim(c.postcode))
"""


def town_ids(customers: DataFrame, towns: DataFrame) -> DataFrame:
    """(id, townid) per customer: the smallest town whose name, state and postcode match,
    ignoring case and surrounding white space; a NULL postcode matches only a NULL one."""
    keyed = towns.groupBy(
        match_key(F.col("name")).alias("_n"), match_key(F.col("state")).alias("_s"),
        match_key(F.col("postcode")).alias("_p"),
    ).agg(F.min("id").alias("townid"))
    c = customers.select(
        "id", match_key(F.col("town")).alias("_cn"), match_key(F.col("state")).alias("_cs"),
        match_key(F.col("postcode")).alias("_cp"),
    )
    cond = (c["_cn"] == keyed["_n"]) & (c["_cs"] == keyed["_s"]) & c["_cp"].eqNullSafe(keyed["_p"])
    return c.join(keyed, cond, "left").select("id", "townid")


def normalize_customer_towns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace each customer's town, state and postcode with the matching town id; write and return it."""
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "normalize_customer_towns")
    c = t.shop_customers
    ids = town_ids(c, t.towns)
    normalised = c.join(ids, "id", "left").select(
        "id", "email", "givenname", "familyname", "street", "townid", "dob", "phone", "spam", "height",
        "vip_status", "vip_discount", "registered",
    )
    return snapshot(normalised, f"{out}/customers")


# ---------------------------------------------------------------- duplicates

DUPLICATE_CUSTOMERS_SQL = """
SELECT givenname, familyname, count(*) AS customers,
       string_agg(CAST(id AS VARCHAR), ', ' ORDER BY id) AS ids,
       string_agg(email, ', ' ORDER BY id) AS emails
FROM shop_customers WHERE givenname IS NOT NULL AND familyname IS NOT NULL
GROUP BY givenname, familyname HAVING count(*) >= 2
"""


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers sharing an exact given and family name, with each name's ids and emails."""
    c = Tables(spark, data_dir).shop_customers.where(
        F.col("givenname").isNotNull() & F.col("familyname").isNotNull())
    repeated = c.groupBy("givenname", "familyname").agg(F.count(F.lit(1)).alias("customers")).where("customers >= 2")
    members = c.join(repeated.select("givenname", "familyname"), ["givenname", "familyname"], "left_semi")
    grouped = members.groupBy("givenname", "familyname").agg(
        F.array_sort(F.collect_list(F.struct("id", "email"))).alias("_m"))
    emails = F.filter(F.transform("_m", lambda m: m["email"]), lambda e: e.isNotNull())
    return grouped.join(repeated, ["givenname", "familyname"]).select(
        "givenname", "familyname", "customers",
        F.array_join(F.transform("_m", lambda m: m["id"].cast("string")), ", ").alias("ids"),
        F.when(F.size(emails) > 0, F.array_join(emails, ", ")).alias("emails"),
    )


CUSTOMER_EMAIL_CONFLICTS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, count(*) AS customers,
       list(id ORDER BY id) AS ids
FROM shop_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def customer_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses used by more than one customer, ignoring case and surrounding spaces."""
    c = Tables(spark, data_dir).shop_customers.where(F.col("email").isNotNull())
    return (
        c.groupBy(match_key(F.col("email")).alias("email_key"))
        .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where("customers >= 2")
    )


# ---------------------------------------------------------------- contact texts

CUSTOMER_CONTACT_CARD_SQL = """
WITH c AS (SELECT id, givenname, familyname,
                  lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_clean,
                  CASE WHEN familyname IS NOT NULL THEN concat_ws(' ', givenname, familyname) END AS full_name
           FROM shop_customers)
SELECT id, full_name, replace(upper(familyname), 'ẞ', 'SS') || ', ' || givenname AS sort_name, email_clean,
       CAST(instr(email_clean, '@') AS INTEGER) AS at_position, CAST(length(full_name) AS INTEGER) AS name_length
FROM c
"""


def customer_contact_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-ready names and contact texts built from the raw customer columns.

    Upper-casing follows Unicode's full case mapping, so ``ß`` becomes ``SS``.
    """
    c = Tables(spark, data_dir).shop_customers
    full = F.when(F.col("familyname").isNotNull(), F.concat_ws(" ", "givenname", "familyname"))
    clean = F.lower(strip(F.col("email")))
    return c.select(
        "id",
        full.alias("full_name"),
        F.concat(F.upper("familyname"), F.lit(", "), F.col("givenname")).alias("sort_name"),
        clean.alias("email_clean"),
        F.instr(clean, "@").cast("int").alias("at_position"),
        F.length(full).cast("int").alias("name_length"),
    )


CLASSIFY_PHONES_SQL = """
SELECT id, phone,
  CASE WHEN phone LIKE '0912%' THEN 'Mobile' WHEN phone LIKE '021%' OR phone LIKE '031%' THEN 'City' END AS kind,
  CASE WHEN phone LIKE '021%' THEN 'tehran' WHEN phone LIKE '031%' THEN 'esfahan' END AS city,
  CASE WHEN phone LIKE '021%' THEN '021' WHEN phone LIKE '031%' THEN '031' END AS code,
  CASE WHEN phone LIKE '021%' OR phone LIKE '031%' THEN substring(phone, 4, 8) END AS number
FROM shop_customers
"""


def classify_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customer phones as mobile or by city area code, splitting out the local number."""
    c = Tables(spark, data_dir).shop_customers
    parts = classify_phone(F.col("phone"))
    return c.select("id", "phone", *[v.alias(k) for k, v in parts.items()])


# ---------------------------------------------------------------- ages and birthdays

CUSTOMER_AGES_SQL = """
WITH c AS (SELECT id, dob,
   day(DATE '2025-01-01') - day(dob) AS d0,
   month(DATE '2025-01-01') - month(dob) AS m0,
   year(DATE '2025-01-01') - year(dob) AS y0,
   day(last_day(dob)) AS dim FROM shop_customers),
b AS (SELECT *, CASE WHEN d0 < 0 THEN d0 + dim ELSE d0 END AS days,
             m0 - CASE WHEN d0 < 0 THEN 1 ELSE 0 END AS m1 FROM c)
SELECT id, dob, CAST(y0 - CASE WHEN m1 < 0 THEN 1 ELSE 0 END AS INTEGER) AS years,
       CAST(CASE WHEN m1 < 0 THEN m1 + 12 ELSE m1 END AS INTEGER) AS months, CAST(days AS INTEGER) AS days
FROM b
"""


def customer_ages(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's calendar age in years, months and days at ``as_of``."""
    c = Tables(spark, data_dir).shop_customers
    years, months, days = calendar_age(F.col("dob"), F.lit(as_of))
    return c.select("id", "dob", years.alias("years"), months.alias("months"), days.alias("days"))


CUSTOMER_AGE_GROUPS_SQL = """
SELECT CAST(10 * floor((year(DATE '2025-01-01') - year(dob)
         - CASE WHEN (month(dob), day(dob)) > (1, 1) THEN 1 ELSE 0 END) / 10) AS INTEGER) AS age_group,
       count(*) AS customers
FROM shop_customers GROUP BY 1
"""


def customer_age_groups(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers per ten-year age group at ``as_of``; NULL dob forms its own group."""
    c = Tables(spark, data_dir).shop_customers
    age = completed_years(F.col("dob"), F.lit(as_of))
    group = (F.floor(age / 10) * 10).cast("int")
    return c.groupBy(group.alias("age_group")).agg(F.count(F.lit(1)).alias("customers"))


MONTHLY_BIRTHDAYS_SQL = """
SELECT CAST(month(dob) AS INTEGER) AS month, monthname(dob) AS month_name, count(*) AS customers
FROM shop_customers GROUP BY 1, 2
"""


def monthly_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per birth month, named, in calendar order (NULL dob last)."""
    c = Tables(spark, data_dir).shop_customers
    return (
        c.groupBy(F.month("dob").cast("int").alias("month"), month_name(F.col("dob")).alias("month_name"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("month").asc_nulls_last())
    )


# ---------------------------------------------------------------- height statistics

HEIGHT_STATISTICS_SQL = """
SELECT count(*) AS customers, count(height) AS measured, min(height) AS min_height, max(height) AS max_height,
       avg(CAST(height AS DOUBLE)) AS mean, stddev_samp(CAST(height AS DOUBLE)) AS stddev_samp,
       stddev_pop(CAST(height AS DOUBLE)) AS stddev_pop, quantile_cont(CAST(height AS DOUBLE), 0.5) AS median
FROM shop_customers
"""


def height_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviations, exact median and extremes of customer heights.

    The exact median keeps a value-to-count map per partition; heights have
    one decimal place in a human range, so the map stays small at any scale.
    """
    c = Tables(spark, data_dir).shop_customers
    h = F.col("height").cast("double")
    return c.agg(
        F.count(F.lit(1)).alias("customers"), F.count("height").alias("measured"),
        F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.avg(h).alias("mean"), F.stddev_samp(h).alias("stddev_samp"), F.stddev_pop(h).alias("stddev_pop"),
        F.percentile(h, 0.5).alias("median"),
    )


def height_bins(customers: DataFrame) -> DataFrame:
    return customers.select(F.floor(F.col("height") + F.lit(0.5)).cast("int").alias("bin"))


HEIGHT_FREQUENCY_SQL = """
SELECT CAST(floor(height + 0.5) AS INTEGER) AS bin, count(*) AS customers,
       count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM shop_customers GROUP BY 1
"""


def height_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per height rounded to whole centimetres, with each bin's share of all customers."""
    bins = height_bins(Tables(spark, data_dir).shop_customers)
    counts = bins.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select("bin", "customers",
                         (F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("share"))


HEIGHT_MODES_SQL = """
WITH f AS (SELECT CAST(floor(height + 0.5) AS INTEGER) AS bin, count(*) AS customers
           FROM shop_customers WHERE height IS NOT NULL GROUP BY 1)
SELECT bin, customers FROM f WHERE customers = (SELECT max(customers) FROM f)
"""


def height_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All most frequent rounded heights, ties kept."""
    from quire.operators.reports import modes

    bins = height_bins(Tables(spark, data_dir).shop_customers)
    return modes(bins, "bin", "customers")


# ---------------------------------------------------------------- VIP customers

VIP_CUSTOMER_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY CASE vip_status WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 ELSE 4 END,
                                   familyname NULLS LAST, id) AS row_order,
       id, familyname,
       CASE vip_status WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze' ELSE 'Unknown' END AS tier,
       vip_discount
FROM shop_customers WHERE vip_status IS NOT NULL
"""

# VIP tiers in business order: status code and label.
VIP_TIERS = [(1, "Gold"), (2, "Silver"), (3, "Bronze")]


def vip_customer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP customers with tier names, Gold first, then Silver, Bronze, Unknown, then by family name."""
    c = Tables(spark, data_dir).shop_customers.where(F.col("vip_status").isNotNull())
    tier = F.lit("Unknown")
    rank = F.lit(len(VIP_TIERS) + 1)
    for code, label in reversed(VIP_TIERS):
        tier = F.when(F.col("vip_status") == code, label).otherwise(tier)
        rank = F.when(F.col("vip_status") == code, code).otherwise(rank)
    keyed = c.select("id", "familyname", "vip_discount", tier.alias("tier"), rank.alias("_tier_order"))
    numbered = row_numbers(keyed, [("_tier_order", True), ("familyname", True), ("id", True)], "row_order")
    return numbered.select("row_order", "id", "familyname", "tier", "vip_discount")


BACKFILL_VIP_DISCOUNTS_SQL = """
SELECT id, vip_status,
       CASE WHEN vip_status IS NOT NULL AND vip_discount IS NULL THEN CAST(0.05 * vip_status AS DECIMAL(3,2))
            ELSE vip_discount END AS vip_discount
FROM shop_customers
"""


def backfill_vip_discounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give VIP customers with a missing discount the tier's standard discount (0.05 per tier step)."""
    out = out_dir or run_dir(spark, "backfill_vip_discounts")
    c = Tables(spark, data_dir).shop_customers
    updated = update_where(
        c, {"vip_discount": (F.lit("0.05").cast("decimal(3,2)") * F.col("vip_status")).cast("decimal(3,2)")},
        F.col("vip_status").isNotNull() & F.col("vip_discount").isNull(),
    )
    stored = snapshot(updated, f"{out}/customers")
    return stored.select("id", "vip_status", "vip_discount")


PURGE_SPAM_CUSTOMERS_SQL = """
SELECT id, email, givenname, familyname, spam FROM shop_customers c
WHERE NOT (coalesce(spam, false) AND NOT EXISTS (SELECT 1 FROM book_sales s WHERE s.customerid = c.id))
"""


def purge_spam_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete spam-flagged customers who never bought; an unknown flag keeps the row."""
    out = out_dir or run_dir(spark, "purge_spam_customers")
    t = Tables(spark, data_dir)
    buyers = t.book_sales.select(F.col("customerid").alias("_buyer")).distinct()
    flagged = t.shop_customers.join(buyers, F.col("id") == F.col("_buyer"), "left")
    kept = delete_where(flagged, F.col("spam").eqNullSafe(True) & F.col("_buyer").isNull()).drop("_buyer")
    stored = snapshot(kept, f"{out}/customers")
    return stored.select("id", "email", "givenname", "familyname", "spam")


def add_customer_column(new_rows: DataFrame, spark: SparkSession, data_dir: str,
                        column: str = "loyalty_code", dtype: str = "string",
                        out_dir: str | None = None) -> DataFrame:
    """Add a nullable column to the stored customer table, then append ``new_rows`` carrying it.

    The customers are written once, as they are, and the new rows appended with
    the wider schema; reading with that schema gives NULL for the older files
    (adding a column that is there already changes nothing).
    """
    path = f"{out_dir or run_dir(spark, 'add_customer_column')}/customers"
    base = Tables(spark, data_dir).shop_customers
    schema = add_column(base, column, dtype).schema
    base.write.mode("overwrite").parquet(path)
    rows = new_rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- customers and their sales

CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT id, givenname, familyname, email FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM book_sales s WHERE s.customerid = c.id)
"""


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that no sale names."""
    t = Tables(spark, data_dir)
    return t.shop_customers.join(
        t.book_sales.select(F.col("customerid").alias("id")).distinct(), "id", "left_anti"
    ).select("id", "givenname", "familyname", "email")


CUSTOMER_SALE_SUMMARY_SQL = """
SELECT c.id, count(s.id) AS sales, CAST(sum(s.total) AS DECIMAL(22,2)) AS sum_total
FROM shop_customers c LEFT JOIN book_sales s ON s.customerid = c.id GROUP BY c.id
"""


def customer_sale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with number of sales and sum of totals (NULL with no sale)."""
    t = Tables(spark, data_dir)
    per = t.book_sales.groupBy(F.col("customerid").alias("id")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total").cast("decimal(22,2)").alias("sum_total"))
    return t.shop_customers.select("id").join(per, "id", "left").select(
        "id", F.coalesce("sales", F.lit(0)).alias("sales"), "sum_total")


CUSTOMER_LAST_ORDER_LOOKUP_SQL = """
WITH last AS (SELECT customerid, max(ordered) AS last_ordered, arg_max_null(total, (ordered, id)) AS last_total
              FROM book_sales WHERE ordered IS NOT NULL GROUP BY customerid)
SELECT c.id, l.last_ordered, l.last_total FROM shop_customers c LEFT JOIN last l ON l.customerid = c.id
"""


def customer_last_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the time and total of their latest dated sale (largest id on ties)."""
    t = Tables(spark, data_dir)
    last = t.book_sales.where(F.col("ordered").isNotNull()).groupBy(F.col("customerid").alias("id")).agg(
        F.max("ordered").alias("last_ordered"),
        F.max_by("total", F.struct("ordered", "id")).alias("last_total"),
    )
    return t.shop_customers.select("id").join(last, "id", "left")


BIG_SPENDERS_SQL = """
SELECT c.id, c.givenname, c.familyname, CAST(s.spent AS DECIMAL(22,2)) AS spent
FROM shop_customers c JOIN (SELECT customerid, sum(total) AS spent FROM book_sales GROUP BY 1) s
  ON s.customerid = c.id
WHERE s.spent >= 2000
"""


def big_spenders(spark: SparkSession, data_dir: str, min_total: float = 2000) -> DataFrame:
    """Customers whose sale totals add up to at least ``min_total``."""
    t = Tables(spark, data_dir)
    spent = t.book_sales.groupBy(F.col("customerid").alias("id")).agg(
        F.sum("total").cast("decimal(22,2)").alias("spent")).where(F.col("spent") >= F.lit(min_total))
    return t.shop_customers.join(spent, "id").select("id", "givenname", "familyname", "spent")


CUSTOMERS_WHO_BOUGHT_GENRE_SQL = """
WITH g AS (SELECT DISTINCT id FROM (
             SELECT id, lower(regexp_replace(unnest(string_split(genres, ',')), '^\\s+|\\s+$', '', 'g')) AS genre
             FROM books) WHERE genre = 'poetry')
SELECT id, givenname, familyname FROM shop_customers
WHERE id IN (SELECT s.customerid FROM book_sales s JOIN sale_items l ON l.saleid = s.id
             WHERE l.bookid IN (SELECT id FROM g))
"""


def customers_who_bought_genre(spark: SparkSession, data_dir: str, genre: str = "Poetry") -> DataFrame:
    """Customers with at least one purchased line of a book carrying ``genre`` (case ignored), once each."""
    from quire.functions.text import list_items

    t = Tables(spark, data_dir)
    books = t.books.where(
        F.exists(list_items(F.col("genres")), lambda g: F.lower(g) == genre.lower())
    ).select(F.col("id").alias("bookid"))
    sales = t.sale_items.join(books, "bookid", "left_semi").select(F.col("saleid").alias("id")).distinct()
    buyers = t.book_sales.join(sales, "id", "left_semi").select(F.col("customerid").alias("id")).distinct()
    return t.shop_customers.join(buyers, "id", "left_semi").select("id", "givenname", "familyname")


# ---------------------------------------------------------------- countries

# Declared maximum length in characters of each countries column.
COUNTRY_LENGTH_LIMITS = {
    "id": 2, "name": 64, "fullname": 160, "localname": 48, "capital": 24, "continent": 16,
    "alpha3": 3, "numeric3": 3, "tld": 2, "phone_prefix": 48, "currency": 3,
}
COUNTRY_REQUIRED = ("id", "name")

COUNTRY_RULE_CHECK_SQL = " UNION ALL ".join(
    [f"SELECT id, '{c}' AS column_name, 'missing' AS rule FROM countries WHERE {c} IS NULL" for c in COUNTRY_REQUIRED]
    + [f"SELECT id, '{c}', 'too_long' FROM countries WHERE length({c}) > {n}" for c, n in COUNTRY_LENGTH_LIMITS.items()]
)


def country_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries rows that break a declared length limit or a required-value rule."""
    c = Tables(spark, data_dir).countries
    rules = [(col, "missing", F.col(col).isNotNull()) for col in COUNTRY_REQUIRED]
    rules += [(col, "too_long", F.length(col) <= n) for col, n in COUNTRY_LENGTH_LIMITS.items()]
    return check_rules(c, "id", rules).select("id", "column_name", "rule")


# ---------------------------------------------------------------- employees

EMPLOYEE_SUPERVISORS_SQL = """
SELECT e.id, e.givenname, e.familyname, e.supervisorid, s.givenname AS supervisor_givenname,
       s.familyname AS supervisor_familyname
FROM employees e LEFT JOIN employees s ON s.id = e.supervisorid
"""


def employee_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee beside the name of their supervisor, if there is one."""
    e = Tables(spark, data_dir).employees
    s = e.select(F.col("id").alias("supervisorid"), F.col("givenname").alias("supervisor_givenname"),
                 F.col("familyname").alias("supervisor_familyname"))
    return e.select("id", "givenname", "familyname", "supervisorid").join(s, "supervisorid", "left").select(
        "id", "givenname", "familyname", "supervisorid", "supervisor_givenname", "supervisor_familyname")


EMPLOYEE_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE h(id, depth, chain, label) AS (
  SELECT id, 1, '', givenname || ' ' || familyname FROM employees WHERE supervisorid IS NULL
  UNION ALL
  SELECT e.id, h.depth + 1, CASE WHEN h.chain = '' THEN h.label ELSE h.label || ' < ' || h.chain END,
         e.givenname || ' ' || e.familyname
  FROM employees e JOIN h ON e.supervisorid = h.id)
SELECT id, CAST(depth AS INTEGER) AS depth, chain FROM h
"""


def employee_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's depth below the root and supervisor chain, nearest supervisor first."""
    e = Tables(spark, data_dir).employees
    labelled = e.select("id", "supervisorid", F.concat_ws(" ", "givenname", "familyname").alias("label"))
    return hierarchy_paths(labelled, "id", "supervisorid", "label")


# ---------------------------------------------------------------- customer details

CUSTOMER_DETAILS_SQL = """
WITH towns_k AS (SELECT lower(trim(name)) AS n, lower(trim(state)) AS s, lower(trim(postcode)) AS p,
                        min(id) AS townid FROM towns GROUP BY 1, 2, 3),
c AS (SELECT c.id, c.givenname, c.familyname, t.townid FROM shop_customers c LEFT JOIN towns_k t
        ON t.n = lower(trim(c.town)) AND t.s = lower(trim(c.state)) AND t.p IS NOT DISTINCT FROM lower(trim(c.postcode)))
SELECT c.id, c.givenname, c.familyname, c.townid, t.name AS town, t.state, t.postcode, t.countryid,
       k.name AS country
FROM c LEFT JOIN towns t ON t.id = c.townid LEFT JOIN countries k ON k.id = t.countryid
"""


def customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the town, state, postcode and country of their matched town.

    A chain of left lookups (customer to town to country) that keeps customers
    whose town or country is unknown, as the shop's address view.
    """
    t = Tables(spark, data_dir)
    towns = t.towns.select(F.col("id").alias("townid"), F.col("name").alias("town"), "state", "postcode", "countryid")
    countries = t.countries.select(F.col("id").alias("countryid"), F.col("name").alias("country"))
    c = t.shop_customers.select("id", "givenname", "familyname").join(town_ids(t.shop_customers, t.towns), "id", "left")
    return c.join(towns, "townid", "left").join(countries, "countryid", "left").select(
        "id", "givenname", "familyname", "townid", "town", "state", "postcode", "countryid", "country")


TOWNS_BY_POSTCODE_SQL = """
SELECT row_number() OVER (ORDER BY TRY_CAST(trim(postcode) AS DECIMAL(38,10)) NULLS LAST, id) AS row_order,
       id, name, state, postcode
FROM towns
"""


def towns_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns listed by postcode read as a number (not as text), then id; towns
    without a readable postcode last."""
    from quire.functions.sorting import as_number

    towns = Tables(spark, data_dir).towns.withColumn("_pc", as_number(F.col("postcode")))
    numbered = row_numbers(towns, [("_pc", True), ("id", True)], "row_order")
    return numbered.select("row_order", "id", "name", "state", "postcode")


CUSTOMER_PHONE_DUPLICATES_SQL = """
SELECT replace(phone, ' ', '') AS phone_key, count(*) AS customers, list(id ORDER BY id) AS ids
FROM shop_customers WHERE phone IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def customer_phone_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers, compared with spaces removed, held by more than one customer."""
    c = Tables(spark, data_dir).shop_customers.where(F.col("phone").isNotNull())
    return (
        c.groupBy(F.replace(F.col("phone"), F.lit(" "), F.lit("")).alias("phone_key"))
        .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where("customers >= 2")
    )


VIP_UPGRADE_CANDIDATES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
spend AS (SELECT s.customerid, sum(p.value) AS spend FROM book_sales s JOIN per_sale p ON p.saleid = s.id
          WHERE s.ordered >= TIMESTAMP '2024-01-01 00:00:00' AND s.ordered < TIMESTAMP '2025-01-01 00:00:00'
          GROUP BY 1 HAVING sum(p.value) IS NOT NULL),
bar AS (SELECT min(sp.spend) AS bar FROM spend sp JOIN shop_customers c ON c.id = sp.customerid WHERE c.vip_status = 3)
SELECT c.id, c.givenname, c.familyname, CAST(sp.spend AS DECIMAL(32,2)) AS spend, CAST(bar.bar AS DECIMAL(32,2)) AS bar
FROM shop_customers c JOIN spend sp ON sp.customerid = c.id, bar
WHERE c.vip_status IS NULL AND sp.spend > bar.bar
"""


def vip_upgrade_candidates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           tier: int = 3) -> DataFrame:
    """Non-VIP customers whose spend in the year before ``as_of`` exceeds the lowest
    spend among current customers of ``tier`` (Bronze by default) in that year.

    The bar is a one-row aggregate broadcast to the comparison; spend is
    aggregated per customer before the customer join.
    """
    from quire.plans.sales import customer_sale_values

    t = Tables(spark, data_dir)
    leap_day = (as_of.month, as_of.day) == (2, 29)
    start = as_of.replace(year=as_of.year - 1, day=28 if leap_day else as_of.day)
    sv = customer_sale_values(t).where((F.col("ordered") >= wall_clock(start)) & (F.col("ordered") < wall_clock(as_of)))
    spend = sv.groupBy(F.col("customerid").alias("id")).agg(F.sum("value").alias("spend")).where(
        F.col("spend").isNotNull())
    c = t.shop_customers.select("id", "givenname", "familyname", "vip_status").join(spend, "id")
    bar = c.where(F.col("vip_status") == tier).agg(F.min("spend").alias("bar"))
    return c.where(F.col("vip_status").isNull()).crossJoin(F.broadcast(bar)).where(
        F.col("spend") > F.col("bar")).select(
        "id", "givenname", "familyname", F.col("spend").cast("decimal(32,2)").alias("spend"),
        F.col("bar").cast("decimal(32,2)").alias("bar"))
