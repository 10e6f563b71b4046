"""Bookshop sales: line cleaning, totals, daily revenue and its windows, reports.

Shared shape of the revenue jobs: sale lines are de-duplicated by id
(copies are exact), valued as quantity x price, and **aggregated per sale
before any join**, so every later join and rollup works on one row per sale
(or per customer) instead of one per line.  Per-day results are bounded by
the calendar (a few thousand rows), so their windows run as ordinary
single-partition windows; anything ordered over customers or sales uses the
distributed ordered scan in ``quire.operators.ordered``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import months_later_midnight, ordinal_day, weekday_name, weekday_number, wall_clock
from quire.functions.numbers import money
from quire.functions.text import match_key
from quire.operators.ordered import rank_table, row_numbers, running, with_previous
from quire.operators.reports import pivot_sums
from quire.session import dealt, materialize, run_dir
from quire.sources.tables import Tables, read_or_none
from quire.sources.writers import append, snapshot, write_clustered

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# ---------------------------------------------------------------- building blocks


def distinct_lines(items: DataFrame, *dealt_by: str) -> DataFrame:
    """Sale lines with loaded-twice copies removed (copies share the id).

    Copies share every other column too.  Where the lines are already dealt by
    some, name these in ``dealt_by``, and removing copies takes no other shuffle.
    """
    return items.dropDuplicates([*dealt_by, "id"])


def line_value(items: DataFrame) -> DataFrame:
    return items.withColumn("line_value", F.col("quantity") * F.col("price"))


def per_sale_value(items: DataFrame, priced_only: bool = False) -> DataFrame:
    """One row per saleid on a distinct line: value = sum of quantity x price, NULL if no line is priced.

    Copies of a line share its sale, so one shuffle by sale serves both the
    removal of copies and the sum.  ``priced_only`` leaves out sales without a
    value; then lines without one are not shuffled at all.
    """
    lines = dealt(items, "saleid")
    if priced_only:  # Spark filters before it deals the lines; filtered first, they would have to be read to be counted
        lines = lines.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    return (
        line_value(distinct_lines(lines, "saleid"))
        .groupBy("saleid")
        .agg(F.sum("line_value").alias("value"))
    )


def sale_values(t: Tables, priced_only: bool = False) -> DataFrame:
    """Sales with at least one line, or at least one priced line: id, customerid, ordered, value."""
    per_sale = per_sale_value(t.sale_items, priced_only)
    return t.book_sales.select("id", "customerid", "ordered").join(
        per_sale.withColumnRenamed("saleid", "id"), "id"
    )


def customer_sale_values(t: Tables) -> DataFrame:
    """``sale_values`` dealt by customer, so that a task sums and joins no more customers as the table grows."""
    return dealt(sale_values(t), "customerid", rows=t.book_sales.count())


# ---------------------------------------------------------------- daily revenue

DAILY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid)
SELECT CAST(s.ordered AS DATE) AS day, count(*) AS sales,
       CAST(sum(p.value) AS DECIMAL(32,2)) AS revenue
FROM book_sales s JOIN per_sale p ON p.saleid = s.id
WHERE s.ordered IS NOT NULL
GROUP BY 1
"""


def daily(t: Tables) -> DataFrame:
    """Per calendar day of ordering: sales with a line, and their revenue."""
    return (
        sale_values(t)
        .where(F.col("ordered").isNotNull())
        .groupBy(F.to_date("ordered").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("value").cast("decimal(32,2)").alias("revenue"))
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of sales per calendar day of ordering."""
    return daily(Tables(spark, data_dir)).select("day", "sales", "revenue")


DAILY_REVENUE_FILLED_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
d AS (SELECT CAST(s.ordered AS DATE) AS day, count(*) AS sales, CAST(sum(p.value) AS DECIMAL(32,2)) AS revenue
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT spine.day, d.sales, d.revenue FROM spine LEFT JOIN d USING (day)
"""


def daily_revenue_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a row for every day from the first to the last sales day; gaps stay NULL."""
    from quire.operators.series import fill_date_gaps

    return fill_date_gaps(daily(Tables(spark, data_dir)), "day").select("day", "sales", "revenue")


RUNNING_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
d AS (SELECT CAST(s.ordered AS DATE) AS day, CAST(sum(p.value) AS DECIMAL(32,2)) AS revenue
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL GROUP BY 1)
SELECT day, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY day) AS DECIMAL(38,2)) AS running_total
FROM d
"""


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its running total from the first day (NULL revenue counts 0)."""
    w = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily(Tables(spark, data_dir)).select(
        "day", "revenue",
        F.sum(F.coalesce("revenue", F.lit(0))).over(w).cast("decimal(38,2)").alias("running_total"),
    )


SLIDING_SEVEN_ROWS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
d AS (SELECT CAST(s.ordered AS DATE) AS day, CAST(sum(p.value) AS DECIMAL(32,2)) AS revenue
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL GROUP BY 1)
SELECT day, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER w AS DECIMAL(38,2)) AS last_seven,
       CAST(count(*) OVER w AS INTEGER) AS rows_in_window
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def sliding_seven_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each sales day and the six previous sales days (rows, not calendar days)."""
    w = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return daily(Tables(spark, data_dir)).select(
        "day", "revenue",
        F.sum(F.coalesce("revenue", F.lit(0))).over(w).cast("decimal(38,2)").alias("last_seven"),
        F.count(F.lit(1)).over(w).cast("int").alias("rows_in_window"),
    )


MONTH_TO_DATE_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
d AS (SELECT CAST(s.ordered AS DATE) AS day, CAST(sum(p.value) AS DECIMAL(32,2)) AS revenue
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL GROUP BY 1)
SELECT day, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY year(day), month(day) ORDER BY day) AS DECIMAL(38,2))
         AS month_to_date
FROM d
"""


def month_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a running total that restarts each calendar month."""
    w = (Window.partitionBy(F.year("day"), F.month("day")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily(Tables(spark, data_dir)).select(
        "day", "revenue",
        F.sum(F.coalesce("revenue", F.lit(0))).over(w).cast("decimal(38,2)").alias("month_to_date"),
    )


REVENUE_DAY_CHANGES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
d AS (SELECT CAST(s.ordered AS DATE) AS day, CAST(sum(p.value) AS DECIMAL(32,2)) AS revenue
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL GROUP BY 1)
SELECT day, revenue,
       lag(revenue) OVER (ORDER BY day) AS previous_revenue,
       lead(revenue) OVER (ORDER BY day) AS next_revenue,
       CAST(revenue - lag(revenue, 7) OVER (ORDER BY day) AS DECIMAL(33,2)) AS change_7
FROM d
"""


def revenue_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales day's revenue beside the previous and next sales day and the change over seven rows."""
    w = Window.orderBy("day")
    return daily(Tables(spark, data_dir)).select(
        "day", "revenue",
        F.lag("revenue").over(w).alias("previous_revenue"),
        F.lead("revenue").over(w).alias("next_revenue"),
        (F.col("revenue") - F.lag("revenue", 7).over(w)).cast("decimal(33,2)").alias("change_7"),
    )


WEEKDAY_SHARE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
w AS (SELECT CAST(dayofweek(CAST(s.ordered AS DATE)) AS INTEGER) AS weekday,
             dayname(CAST(s.ordered AS DATE)) AS name, sum(p.value) AS revenue
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL GROUP BY 1, 2)
SELECT weekday, name, CAST(revenue AS DECIMAL(32,2)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM w WHERE revenue IS NOT NULL
"""


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all revenue taken on each weekday (0 Sunday to 6 Saturday)."""
    per_day = daily(Tables(spark, data_dir))
    by_weekday = (
        per_day.groupBy(weekday_number(F.col("day")).alias("weekday"), weekday_name(F.col("day")).alias("name"))
        .agg(F.sum("revenue").cast("decimal(32,2)").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    return by_weekday.select(
        "weekday", "name", "revenue",
        F.try_divide(F.col("revenue").cast("double"),
                     F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())).alias("share"),
    )


# ---------------------------------------------------------------- delivery status

DELIVERY_STATUS_SQL = """
SELECT status, count(*) AS sales FROM (
  SELECT CASE
    WHEN shipped IS NOT NULL THEN
      CASE WHEN shipped - CAST(ordered AS DATE) > 14 THEN 'Shipped Late' ELSE 'Shipped' END
    WHEN DATE '2025-01-01' - CAST(ordered AS DATE) < 7 THEN 'Current'
    WHEN DATE '2025-01-01' - CAST(ordered AS DATE) < 14 THEN 'Due'
    ELSE 'Overdue' END AS status
  FROM book_sales) GROUP BY status
"""


def delivery_status(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Classify every sale as Shipped, Shipped Late, Current, Due or Overdue at ``as_of`` and count each."""
    s = Tables(spark, data_dir).book_sales
    order_day = F.to_date("ordered")
    waited = F.datediff(F.lit(as_of), order_day)
    status = (
        F.when(F.col("shipped").isNotNull(),
               F.when(F.datediff("shipped", order_day) > 14, "Shipped Late").otherwise("Shipped"))
        .when(waited < 7, "Current")
        .when(waited < 14, "Due")
        .otherwise("Overdue")
    )
    return s.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("sales"))


# ---------------------------------------------------------------- pivots, rollups, cubes

REVENUE_BY_STATE_AND_TIER_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
v AS (SELECT lower(trim(c.state)) AS state, c.vip_status, p.value
      FROM book_sales s JOIN shop_customers c ON c.id = s.customerid
      LEFT JOIN per_sale p ON p.saleid = s.id)
SELECT state,
  CAST(sum(value) FILTER (WHERE vip_status = 1) AS DECIMAL(32,2)) AS gold,
  CAST(sum(value) FILTER (WHERE vip_status = 2) AS DECIMAL(32,2)) AS silver,
  CAST(sum(value) FILTER (WHERE vip_status = 3) AS DECIMAL(32,2)) AS bronze,
  CAST(sum(value) FILTER (WHERE vip_status IS NULL) AS DECIMAL(32,2)) AS other,
  CAST(sum(value) AS DECIMAL(32,2)) AS total
FROM v GROUP BY state
"""


def revenue_by_state_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab of revenue by customer state (case and spacing folded) and VIP tier."""
    t = Tables(spark, data_dir)
    per_sale = per_sale_value(t.sale_items).withColumnRenamed("saleid", "id")
    # Pre-aggregate to one row per customer before joining customers: a
    # customer with a third of all sales is then one row in the join.
    per_customer = (
        t.book_sales.select("id", "customerid").join(per_sale, "id", "left")
        .groupBy("customerid").agg(F.sum("value").alias("value"))
    )
    customers = t.shop_customers.select(
        F.col("id").alias("customerid"), match_key(F.col("state")).alias("state"), "vip_status"
    )
    v = per_customer.join(customers, "customerid")
    tier = F.col("vip_status")
    cells = {"gold": tier == 1, "silver": tier == 2, "bronze": tier == 3, "other": tier.isNull(), "total": F.lit(True)}
    return pivot_sums(v, ["state"], "value", cells, cast="decimal(32,2)")


REVENUE_CUBE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
v AS (SELECT CAST(year(s.ordered) AS INTEGER) AS year, c.vip_status, c.spam, p.value
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id
      LEFT JOIN shop_customers c ON c.id = s.customerid)
SELECT CAST(grouping(year, vip_status, spam) AS INTEGER) AS grouping_id, year, vip_status, spam,
       count(*) AS sales, CAST(sum(value) AS DECIMAL(32,2)) AS revenue
FROM v GROUP BY CUBE (year, vip_status, spam)
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of sales for every combination of year, VIP tier and spam flag."""
    t = Tables(spark, data_dir)
    sv = customer_sale_values(t)
    # One row per (customer, year) before the customer join: bounded per customer.
    per_cy = sv.groupBy("customerid", F.year("ordered").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("value").alias("value")
    )
    v = per_cy.join(
        t.shop_customers.select(F.col("id").alias("customerid"), "vip_status", "spam"), "customerid", "left"
    )
    columns = ("grouping_id", "year", "vip_status", "spam", "sales", "revenue")
    parts = v.cube("year", "vip_status", "spam").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("sales").alias("sales"),
        F.sum("value").cast("decimal(32,2)").alias("revenue"),
    ).where("grouping_id < 7").select(*columns)
    # A cube of no rows has no overall row; take it from a global aggregate.
    total = v.agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
                  F.sum("value").cast("decimal(32,2)").alias("revenue")).select(
        F.lit(7).alias("grouping_id"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("vip_status"),
        F.lit(None).cast("boolean").alias("spam"), "sales", "revenue")
    return parts.unionByName(total)


REVENUE_GROUPING_SETS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
v AS (SELECT CAST(year(s.ordered) AS INTEGER) AS year, c.vip_status, p.value
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id
      LEFT JOIN shop_customers c ON c.id = s.customerid)
SELECT CASE grouping(year, vip_status) WHEN 1 THEN 'year' WHEN 2 THEN 'tier' ELSE 'total' END AS level,
       year, vip_status, CAST(sum(value) AS DECIMAL(32,2)) AS revenue
FROM v GROUP BY GROUPING SETS ((year), (vip_status), ())
"""


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year, per VIP tier and overall."""
    t = Tables(spark, data_dir)
    sv = customer_sale_values(t)
    per_cy = sv.groupBy("customerid", F.year("ordered").alias("year")).agg(F.sum("value").alias("value"))
    v = per_cy.join(t.shop_customers.select(F.col("id").alias("customerid"), "vip_status"), "customerid", "left")
    gid = F.grouping_id()
    parts = v.groupingSets([["year"], ["vip_status"]], "year", "vip_status").agg(
        F.when(gid == 1, "year").otherwise("tier").alias("level"),
        F.sum("value").cast("decimal(32,2)").alias("revenue"),
    ).select("level", "year", "vip_status", "revenue")
    # The overall set of no rows is empty; take it from a global aggregate.
    total = v.agg(F.sum("value").cast("decimal(32,2)").alias("revenue")).select(
        F.lit("total").alias("level"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("vip_status"), "revenue")
    return parts.unionByName(total)


REVENUE_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
towns_k AS (SELECT id, lower(trim(name)) AS n, lower(trim(state)) AS s, lower(trim(postcode)) AS p FROM towns),
cust AS (SELECT c.id, (SELECT min(t.id) FROM towns_k t
                       WHERE t.n = lower(trim(c.town)) AND t.s = lower(trim(c.state))
                         AND t.p IS NOT DISTINCT FROM lower(trim(c.postcode))) AS townid
         FROM shop_customers c),
v AS (SELECT t.countryid, t.state, t.id AS townid, p.value
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id
      LEFT JOIN cust c ON c.id = s.customerid LEFT JOIN towns t ON t.id = c.townid),
r AS (SELECT 3 - grouping(countryid) - grouping(state) - grouping(townid) AS level, countryid, state, townid,
             CAST(sum(value) AS DECIMAL(32,2)) AS revenue
      FROM v GROUP BY ROLLUP (countryid, state, townid))
SELECT * FROM r WHERE level > 0
UNION ALL SELECT 0, NULL, NULL, NULL, CAST(sum(value) AS DECIMAL(32,2)) FROM v
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue subtotals by the customer's country, state and town, with a grand total."""
    from quire.plans.customers import town_ids

    t = Tables(spark, data_dir)
    sv = sale_values(t)
    per_customer = sv.groupBy("customerid").agg(F.sum("value").alias("value"))
    towns = t.towns.select(F.col("id").alias("townid"), "countryid", "state")
    v = (
        per_customer.join(town_ids(t.shop_customers, t.towns).withColumnRenamed("id", "customerid"),
                          "customerid", "left")
        .join(towns, "townid", "left")
    )
    levels = v.rollup("countryid", "state", "townid").agg(
        (3 - F.grouping("countryid") - F.grouping("state") - F.grouping("townid")).cast("int").alias("level"),
        F.sum("value").cast("decimal(32,2)").alias("revenue"),
    ).where("level > 0")
    # A rollup of no rows has no grand total; take it from a global aggregate.
    total = v.agg(F.sum("value").cast("decimal(32,2)").alias("revenue")).select(
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("countryid"),
        F.lit(None).cast("string").alias("state"), F.lit(None).cast("bigint").alias("townid"), "revenue",
    )
    return levels.select("level", "countryid", "state", "townid", "revenue").unionByName(total)


SUBTOTAL_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
v AS (SELECT CAST(year(s.ordered) AS INTEGER) AS year, CAST(month(s.ordered) AS INTEGER) AS month, p.value
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id WHERE s.ordered IS NOT NULL),
r AS (SELECT year, month, grouping(year) AS gy, grouping(month) AS gm, CAST(sum(value) AS DECIMAL(32,2)) AS revenue
      FROM v GROUP BY ROLLUP (year, month))
SELECT CAST(row_number() OVER (ORDER BY gy, year, gm, month) AS INTEGER) AS row_order, year, month,
       CASE WHEN gy = 1 THEN 'Grand total' WHEN gm = 1 THEN 'Year total' END AS label, revenue
FROM r
"""


def subtotal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year and month with labelled subtotals sorted after their details.

    Labels come from ``grouping()``, never from a NULL key, so a real NULL can
    never read as a total.  The report has one row per month, year and the
    grand total, so numbering it in a single ordered window is bounded.
    """
    t = Tables(spark, data_dir)
    v = sale_values(t).where(F.col("ordered").isNotNull()).select(
        F.year("ordered").alias("year"), F.month("ordered").alias("month"), "value"
    )
    per_month = v.groupBy("year", "month").agg(F.sum("value").alias("value"))
    r = per_month.rollup("year", "month").agg(
        F.grouping("year").alias("gy"), F.grouping("month").alias("gm"),
        F.sum("value").cast("decimal(32,2)").alias("revenue"),
    ).where("gy = 0")
    total = per_month.agg(F.sum("value").cast("decimal(32,2)").alias("revenue")).select(
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.lit(1).cast("tinyint").alias("gy"), F.lit(1).cast("tinyint").alias("gm"), "revenue",
    )
    r = r.unionByName(total)
    w = Window.orderBy("gy", F.col("year").asc_nulls_last(), "gm", F.col("month").asc_nulls_last())
    return r.select(
        F.row_number().over(w).cast("int").alias("row_order"),
        "year", "month",
        F.when(F.col("gy") == 1, "Grand total").when(F.col("gm") == 1, "Year total").alias("label"),
        "revenue",
    )


# ---------------------------------------------------------------- line and customer level

SALE_LINES_WITH_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT l.*, s.customerid FROM sale_items l JOIN book_sales s ON s.id = l.saleid),
v AS (SELECT id, saleid, customerid, CAST(quantity * price AS DECIMAL(23,2)) AS line_value FROM lines)
SELECT id, saleid, customerid, line_value,
  CAST(sum(line_value) OVER (PARTITION BY saleid) AS DECIMAL(33,2)) AS sale_value,
  CAST(sum(line_value) OVER (PARTITION BY customerid) AS DECIMAL(33,2)) AS customer_value,
  CASE WHEN sum(line_value) OVER (PARTITION BY saleid) = 0 THEN NULL
       ELSE CAST(line_value AS DOUBLE) / CAST(sum(line_value) OVER (PARTITION BY saleid) AS DOUBLE) END
    AS share_of_sale
FROM v
"""


def sale_lines_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line beside its sale's total and its customer's total.

    The lines are shuffled once, by sale; both totals and the result start from
    there.  Customers' totals are joined to the sales, which are far fewer than
    the lines, and aggregated rather than computed with a partitioned window:
    a customer holding a large share of all lines is combined map-side instead
    of sorted in one task.
    """
    t = Tables(spark, data_dir)
    lines = line_value(distinct_lines(dealt(t.sale_items, "saleid"), "saleid"))
    sales = t.book_sales.select(F.col("id").alias("saleid"), "customerid")
    per_customer = lines.join(sales, "saleid").groupBy("customerid").agg(
        F.sum("line_value").cast("decimal(33,2)").alias("customer_value"))
    sale_value = F.sum("line_value").over(Window.partitionBy("saleid"))
    out = lines.join(sales.join(per_customer, "customerid"), "saleid").withColumn(
        "sale_value", sale_value.cast("decimal(33,2)"))
    share = F.when(F.col("sale_value") != 0,
                   F.col("line_value").cast("double") / F.col("sale_value").cast("double"))
    return out.select("id", "saleid", "customerid", F.col("line_value").cast("decimal(23,2)").alias("line_value"),
                      "sale_value", "customer_value", share.alias("share_of_sale"))


def customer_spend(t: Tables) -> DataFrame:
    """Spend per customer over all their sales; customers with no priced line are left out."""
    return (
        sale_values(t, priced_only=True).groupBy("customerid").agg(F.sum("value").alias("spend"))
        .where(F.col("spend").isNotNull())
        .select("customerid", F.col("spend").cast("decimal(32,2)").alias("spend"))
    )


CUSTOMER_SPEND_RANK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
sp AS (SELECT s.customerid, CAST(sum(p.value) AS DECIMAL(32,2)) AS spend
       FROM book_sales s JOIN per_sale p ON p.saleid = s.id GROUP BY 1 HAVING sum(p.value) IS NOT NULL),
j AS (SELECT sp.*, lower(trim(c.state)) AS state FROM sp LEFT JOIN shop_customers c ON c.id = sp.customerid)
SELECT customerid, state, spend,
  CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (ORDER BY spend DESC) AS INTEGER) AS dense_rank,
  CAST(rank() OVER (PARTITION BY state ORDER BY spend DESC) AS INTEGER) AS state_rank
FROM j
"""


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend overall (with and without gaps) and within their state."""
    t = Tables(spark, data_dir)
    # One row per customer, materialised once: both rankings and the final
    # join read it without recomputing the joins.
    spend = materialize(customer_spend(t).join(
        t.shop_customers.select(F.col("id").alias("customerid"), match_key(F.col("state")).alias("state")),
        "customerid", "left",
    ))
    overall = rank_table(spend, "spend", ascending=False)
    in_state = rank_table(spend, "spend", ascending=False, partition_by=["state"],
                          rank="state_rank", dense_rank="_state_dense").select(
        F.col("state").alias("_state"), F.col("spend").alias("_spend"), "state_rank")
    ranked = spend.join(overall, "spend").join(
        in_state, F.col("state").eqNullSafe(F.col("_state")) & (F.col("spend") == F.col("_spend")))
    return ranked.select("customerid", "state", "spend", "rank", "dense_rank", "state_rank")


CUSTOMER_SPEND_DECILES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
sp AS (SELECT s.customerid, CAST(sum(p.value) AS DECIMAL(32,2)) AS spend
       FROM book_sales s JOIN per_sale p ON p.saleid = s.id GROUP BY 1 HAVING sum(p.value) IS NOT NULL)
SELECT customerid, spend, CAST(ntile(10) OVER (ORDER BY spend DESC, customerid) AS INTEGER) AS decile FROM sp
"""


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count groups of spending customers, largest spend first (NTILE semantics)."""
    t = Tables(spark, data_dir)
    spend = materialize(customer_spend(t))
    numbered = row_numbers(spend, [("spend", False), ("customerid", True)], "r")
    n = spend.agg(F.count(F.lit(1)).alias("n"))
    r, total = F.col("r"), F.col("n")
    q = (total / 10).cast("long")  # integer quotient
    rem = total - q * 10
    big = q + 1
    decile = F.when(r <= rem * big, ((r - 1) / big).cast("long") + 1).otherwise(
        rem + ((r - rem * big - 1) / q).cast("long") + 1
    )
    return numbered.crossJoin(F.broadcast(n)).select("customerid", "spend", decile.cast("int").alias("decile"))


RUNNING_TOTAL_BY_SALE_SQL = """
SELECT id, ordered, total,
  CASE WHEN ordered IS NULL THEN NULL ELSE
    CAST(sum(total) OVER (ORDER BY ordered RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) END
    AS running_total
FROM book_sales
"""


def running_total_by_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the sum of totals of all sales ordered at or before it (ties share)."""
    s = Tables(spark, data_dir).book_sales.select("id", "ordered", "total")
    dated = running(s.where(F.col("ordered").isNotNull()), [("ordered", True)],
                    {"running_total": F.col("total")}, frame="range")
    undated = s.where(F.col("ordered").isNull()).withColumn("running_total", F.lit(None))
    return dated.unionByName(undated).select(
        "id", "ordered", "total", F.col("running_total").cast("decimal(38,2)").alias("running_total"))


LATEST_SALE_PER_CUSTOMER_SQL = """
SELECT customerid, id AS saleid, ordered, total FROM book_sales s
WHERE ordered = (SELECT max(ordered) FROM book_sales x WHERE x.customerid = s.customerid)
"""


def latest_sale_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent dated sale, keeping all sales tied at that time."""
    s = Tables(spark, data_dir).book_sales.where(F.col("ordered").isNotNull())
    latest = s.groupBy("customerid").agg(F.max("ordered").alias("ordered"))
    return s.join(latest, ["customerid", "ordered"]).select(
        "customerid", F.col("id").alias("saleid"), "ordered", "total")


# ---------------------------------------------------------------- report formats

SALES_REPORT_FORMATTING_SQL = """
SELECT id, strftime(ordered, '%Y-%m') AS month, dayname(ordered) AS weekday,
  CAST(day(ordered) AS VARCHAR) ||
    CASE WHEN day(ordered) IN (11, 12, 13) THEN 'th' WHEN day(ordered) % 10 = 1 THEN 'st'
         WHEN day(ordered) % 10 = 2 THEN 'nd' WHEN day(ordered) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_ordinal,
  '$' || format('{:,.2f}', CAST(total AS DOUBLE)) AS amount
FROM book_sales WHERE ordered IS NOT NULL
"""


def sales_report_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales listing with month, weekday, ordinal day and a currency amount for a printed report."""
    s = Tables(spark, data_dir).book_sales.where(F.col("ordered").isNotNull())
    return s.select(
        "id",
        F.date_format("ordered", "yyyy-MM").alias("month"),
        weekday_name(F.col("ordered")).alias("weekday"),
        ordinal_day(F.col("ordered")).alias("day_ordinal"),
        money(F.col("total")).alias("amount"),
    )


SALE_REVIEW_REMINDERS_SQL = """
SELECT id, ordered, CAST(CAST(ordered AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP) AS remind_at
FROM book_sales WHERE ordered IS NOT NULL
"""


def sale_review_reminders(spark: SparkSession, data_dir: str, months: int = 1) -> DataFrame:
    """Review date: midnight ``months`` calendar months after each order, clamped to month end."""
    s = Tables(spark, data_dir).book_sales.where(F.col("ordered").isNotNull())
    return s.select("id", "ordered", months_later_midnight(F.col("ordered"), months).alias("remind_at"))


# ---------------------------------------------------------------- approximate figures

PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_sale_total_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of sale totals with rank error at most ``1 / accuracy`` of N.

    One streaming quantile sketch per partition, merged: no sort and no
    single group in memory.
    """
    s = Tables(spark, data_dir).book_sales
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    agg = s.agg(F.percentile_approx("total", ps, accuracy).alias("values"))
    return agg.select(F.posexplode(ps).alias("i", "p"), "values").select(
        "p", F.col("values")[F.col("i")].cast("decimal(12,2)").alias("value"))


def approx_distinct_buyers_per_book(spark: SparkSession, data_dir: str, lg_entries: int = 13) -> DataFrame:
    """Estimated distinct buyers per book: one theta sketch each, in a single pass over the lines.

    A sketch counts exactly up to about ``2 ** lg_entries`` buyers and with a
    standard error of ``2 ** (-lg_entries / 2)`` (1.1%) beyond.  Sketches are
    built before the shuffle, so a bestseller is spread over all tasks.
    """
    t = Tables(spark, data_dir)
    lines = dealt(t.sale_items.select("id", "saleid", "bookid"), "saleid").dropDuplicates(["saleid", "id"])
    buyers = lines.join(t.book_sales.select(F.col("id").alias("saleid"), "customerid"), "saleid")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("customerid", lg_entries))
    return buyers.groupBy("bookid").agg(estimate.cast("long").alias("buyers"), F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------- line maintenance

CLEAN_SALE_ITEMS_SQL = """
SELECT DISTINCT * FROM sale_items
WHERE saleid IN (SELECT id FROM book_sales) AND bookid IN (SELECT id FROM books)
"""


def clean_sale_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated sale lines and set aside lines whose sale or book does not exist.

    Writes every line once under ``out_dir``: clean lines in the partition
    ``reason=none``, orphans in the one named for what they lack.  Returns the
    clean lines as stored.
    """
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "clean_sale_items")
    lines = distinct_lines(t.sale_items)
    sales = t.book_sales.select(F.col("id").alias("saleid"), F.lit(True).alias("_sale"))
    books = t.books.select(F.col("id").alias("bookid"), F.lit(True).alias("_book"))
    checked = lines.join(sales, "saleid", "left").join(books, "bookid", "left").select(
        *[F.col(c) for c in ("id", "saleid", "bookid", "quantity", "price")],
        F.when(F.col("_sale").isNull(), "orphan_sale").when(F.col("_book").isNull(), "orphan_book")
        .otherwise("none").alias("reason"),
    )
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/lines")
    stored = spark.read.schema(checked.schema).parquet(f"{out}/lines")
    return stored.where(F.col("reason") == "none").drop("reason")


PRICE_SALE_ITEMS_SQL = """
SELECT l.id, l.saleid, l.bookid, l.quantity, coalesce(l.price, CAST(b.price AS DECIMAL(12,2))) AS price
FROM (SELECT DISTINCT * FROM sale_items) l LEFT JOIN books b ON b.id = l.bookid
"""


def priced_lines(items: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct lines with a missing price copied from the book.

    Only the unpriced lines take part in the join with books, which keeps a
    bestseller's many priced lines out of the (skew-prone) join.
    """
    lines = distinct_lines(items)
    priced = lines.where(F.col("price").isNotNull())
    unpriced = lines.where(F.col("price").isNull()).drop("price").join(
        books.select(F.col("id").alias("bookid"), F.col("price").cast("decimal(12,2)").alias("price")),
        "bookid", "left",
    )
    cols = ["id", "saleid", "bookid", "quantity", "price"]
    return priced.select(*cols).unionByName(unpriced.select(*cols))


def price_sale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale line with a missing price filled from the book's current price."""
    t = Tables(spark, data_dir)
    return priced_lines(t.sale_items, t.books)


SALE_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
sub AS (SELECT saleid, CAST(sum(quantity * price) AS DECIMAL(22,2)) AS subtotal FROM lines GROUP BY saleid)
SELECT s.id AS saleid, sub.subtotal,
  CAST(round(sub.subtotal * 1.1 * (1 - coalesce(c.vip_discount, 0)), 2) AS DECIMAL(22,2)) AS total
FROM book_sales s JOIN sub ON sub.saleid = s.id LEFT JOIN shop_customers c ON c.id = s.customerid
"""


def totals(lines: DataFrame, sales: DataFrame, customers: DataFrame, tax: str = "1.1") -> DataFrame:
    """Per sale with a line: subtotal of quantity x price, and the total with tax less the VIP discount."""
    sub = line_value(lines).groupBy("saleid").agg(F.sum("line_value").cast("decimal(22,2)").alias("subtotal"))
    s = sales.select(F.col("id").alias("saleid"), "customerid").join(sub, "saleid")
    s = s.join(customers.select(F.col("id").alias("customerid"), "vip_discount"), "customerid", "left")
    total = F.round(F.col("subtotal") * F.lit(tax).cast("decimal(2,1)")
                    * (F.lit(1) - F.coalesce("vip_discount", F.lit(0))), 2)
    return s.select("saleid", "subtotal", total.cast("decimal(22,2)").alias("total"))


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's total: sum of quantity x price, plus 10% tax, less the customer's VIP discount."""
    t = Tables(spark, data_dir)
    return totals(distinct_lines(t.sale_items), t.book_sales, t.shop_customers)


FILL_SALE_TOTALS_SQL = """
WITH lines AS (SELECT l.id, l.saleid, l.quantity, coalesce(l.price, CAST(b.price AS DECIMAL(12,2))) AS price
               FROM (SELECT DISTINCT * FROM sale_items) l LEFT JOIN books b ON b.id = l.bookid),
sub AS (SELECT saleid, sum(quantity * price) AS subtotal FROM lines GROUP BY saleid),
calc AS (SELECT s.id, CAST(round(sub.subtotal * 1.1 * (1 - coalesce(c.vip_discount, 0)), 2) AS DECIMAL(12,2)) AS t
         FROM book_sales s JOIN sub ON sub.saleid = s.id LEFT JOIN shop_customers c ON c.id = s.customerid)
SELECT s.id, s.customerid, s.ordered, s.shipped, coalesce(s.total, calc.t) AS total
FROM book_sales s LEFT JOIN calc ON calc.id = s.id
"""


def fill_sale_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price lines from books, then write computed totals onto sales whose total is missing.

    Writes ``sale_items`` (priced) and ``book_sales`` (filled) under
    ``out_dir``; returns the stored sales.
    """
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "fill_sale_totals")
    lines = snapshot(priced_lines(t.sale_items, t.books), f"{out}/sale_items")
    open_sales = t.book_sales.where(F.col("total").isNull())
    computed = totals(lines.join(open_sales.select(F.col("id").alias("saleid")), "saleid", "left_semi"),
                      open_sales, t.shop_customers)
    filled = t.book_sales.join(computed.select(F.col("saleid").alias("id"), F.col("total").alias("_t")), "id", "left")
    sales = filled.select("id", "customerid", "ordered", "shipped",
                          F.coalesce("total", F.col("_t").cast("decimal(12,2)")).alias("total"))
    return snapshot(sales, f"{out}/book_sales")


def post_sales(baskets: DataFrame, spark: SparkSession, data_dir: str, as_of: dt.datetime,
               out_dir: str | None = None) -> DataFrame:
    """Turn a batch of baskets into new sales and lines with fresh ids, copied prices and totals.

    ``baskets`` holds (basket, customerid, bookid, quantity).  New sale ids
    follow the largest stored sale id in basket order; new line ids follow the
    largest line id in (basket, bookid) order.  Writes the new ``book_sales``
    and ``sale_items`` rows under ``out_dir`` and returns the new sales.
    """
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "post_sales")
    baskets = materialize(baskets)  # read by both numbering passes; computed once
    max_sale = t.book_sales.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_ms"))
    max_line = t.sale_items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_ml"))
    heads = baskets.groupBy("basket").agg(F.first("customerid").alias("customerid"))
    heads = row_numbers(heads, [("basket", True)], "_r").crossJoin(F.broadcast(max_sale)).select(
        "basket", "customerid", (F.col("_ms") + F.col("_r")).alias("saleid"))
    items = row_numbers(baskets.select("basket", "bookid", "quantity"), [("basket", True), ("bookid", True)], "_r")
    items = items.crossJoin(F.broadcast(max_line)).join(heads.select("basket", "saleid"), "basket")
    new_lines = items.select(
        (F.col("_ml") + F.col("_r")).alias("id"), "saleid", "bookid",
        F.col("quantity").cast("int").alias("quantity"), F.lit(None).cast("decimal(12,2)").alias("price"))
    new_lines = snapshot(priced_lines(new_lines, t.books), f"{out}/sale_items")
    new_sales = heads.select(F.col("saleid").alias("id"), "customerid",
                             wall_clock(as_of).alias("ordered"),
                             F.lit(None).cast("date").alias("shipped"))
    computed = totals(new_lines, new_sales, t.shop_customers)
    sales = new_sales.join(computed.select(F.col("saleid").alias("id"), "total"), "id", "left").select(
        "id", "customerid", "ordered", "shipped", F.col("total").cast("decimal(12,2)").alias("total"))
    return snapshot(sales, f"{out}/book_sales")


ARCHIVE_UNDATED_SALES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items)
SELECT s.id AS saleid, s.customerid,
  string_agg(CAST(l.bookid AS VARCHAR) || ':' || coalesce(CAST(l.quantity AS VARCHAR), ''), ';'
             ORDER BY l.bookid, l.quantity NULLS LAST) AS items,
  TIMESTAMP '2025-01-01 00:00:00' AS deleted_date
FROM book_sales s JOIN lines l ON l.saleid = s.id
WHERE s.ordered IS NULL GROUP BY s.id, s.customerid
"""


def archive_undated_sales(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = dt.datetime(2025, 1, 1),
                          out_dir: str | None = None) -> DataFrame:
    """Delete sales with no order time and their lines, archiving each deleted sale's book:quantity list.

    Writes ``book_sales`` and ``sale_items`` without the deleted rows and
    appends to ``archive`` under ``out_dir``; returns this run's archive rows.
    A sale without lines is deleted but not archived.  Kept sales keep all
    their stored lines, and a rerun archives only sales not yet in ``archive``.
    """
    t = Tables(spark, data_dir)
    out = out_dir or run_dir(spark, "archive_undated_sales")
    deleted = t.book_sales.where(F.col("ordered").isNull()).select(F.col("id").alias("saleid"), "customerid")
    doomed = distinct_lines(t.sale_items.join(deleted, "saleid"))
    entry = F.struct(F.col("bookid"), F.col("quantity").isNull().alias("qnull"), F.col("quantity"))
    archive = doomed.groupBy("saleid", "customerid").agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        "saleid", "customerid",
        F.array_join(F.transform("_e", lambda e: F.concat(
            e["bookid"].cast("string"), F.lit(":"), F.coalesce(e["quantity"].cast("string"), F.lit(""))
        )), ";").alias("items"),
        wall_clock(as_of).alias("deleted_date"),
    )
    known = read_or_none(spark, f"{out}/archive")
    if known is not None:
        archive = archive.join(known.select("saleid"), "saleid", "left_anti")
    archive = snapshot(archive, run_dir(spark, "archive_batch"))
    append(archive, f"{out}/archive")
    t.book_sales.where(F.col("ordered").isNotNull()).write.mode("overwrite").parquet(f"{out}/book_sales")
    t.sale_items.join(deleted.select("saleid"), "saleid", "left_anti").write.mode("overwrite").parquet(f"{out}/sale_items")
    return archive


SALES_WITH_ORDER_DATE_SQL = """
SELECT id, customerid, ordered, shipped, total, CAST(ordered AS DATE) AS ordered_date FROM book_sales
"""


def with_order_date(sales: DataFrame) -> DataFrame:
    """Derived column recomputed on every write, so it never disagrees with ``ordered``."""
    return sales.withColumn("ordered_date", F.to_date("ordered"))


def sales_with_order_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store book sales with the derived ``ordered_date`` column and return them as stored."""
    out = out_dir or run_dir(spark, "sales_with_order_date")
    return snapshot(with_order_date(Tables(spark, data_dir).book_sales), f"{out}/book_sales")


CLUSTER_SALE_ITEMS_SQL = "SELECT * FROM sale_items"


def cluster_sale_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite sale lines range-laid-out and sorted by (saleid, bookid), and read them back."""
    out = out_dir or run_dir(spark, "cluster_sale_items")
    return write_clustered(Tables(spark, data_dir).sale_items, ["saleid", "bookid"], f"{out}/sale_items")


REVENUE_LEVEL_SUMMARIES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_items),
per_sale AS (SELECT saleid, sum(quantity * price) AS value FROM lines GROUP BY saleid),
v AS (SELECT s.customerid, lower(regexp_replace(c.state, '^\\s+|\\s+$', '', 'g')) AS state, p.value
      FROM book_sales s JOIN per_sale p ON p.saleid = s.id LEFT JOIN shop_customers c ON c.id = s.customerid)
SELECT 'customer' AS level, state, customerid, count(*) AS sales, CAST(sum(value) AS DECIMAL(32,2)) AS revenue
FROM v GROUP BY state, customerid
UNION
SELECT 'state', state, NULL, count(*), CAST(sum(value) AS DECIMAL(32,2)) FROM v GROUP BY state
UNION
SELECT 'total', NULL, NULL, count(*), CAST(sum(value) AS DECIMAL(32,2)) FROM v
"""


def revenue_level_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sales per customer, per state and in total, stacked as one table.

    Each level is its own summary, NULL-padded and marked by ``level``, and
    the stack removes duplicate rows (SQL UNION).  The customer level is
    aggregated once and the coarser levels are built from it, so the line
    data is read one time.
    """
    from quire.operators.reports import union_summaries

    t = Tables(spark, data_dir)
    per_customer = sale_values(t).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("value").alias("value"))
    states = t.shop_customers.select(F.col("id").alias("customerid"), match_key(F.col("state")).alias("state"))
    v = materialize(per_customer.join(states, "customerid", "left"))
    revenue = F.col("value").cast("decimal(32,2)").alias("revenue")
    customer_level = v.select(F.lit("customer").alias("level"), "state", "customerid", "sales", revenue)
    state_level = v.groupBy("state").agg(F.sum("sales").alias("sales"), F.sum("value").alias("value")).select(
        F.lit("state").alias("level"), "state", F.lit(None).cast("bigint").alias("customerid"), "sales", revenue)
    total_level = v.agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), F.sum("value").alias("value")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("bigint").alias("customerid"), "sales", revenue)
    return union_summaries(customer_level, state_level, total_level)


CUSTOMER_REORDER_INTERVAL_SQL = """
WITH g AS (SELECT customerid,
                  datediff('day', CAST(lag(ordered) OVER (PARTITION BY customerid ORDER BY ordered, id) AS DATE),
                           CAST(ordered AS DATE)) AS gap
           FROM book_sales WHERE ordered IS NOT NULL)
SELECT customerid, count(gap) + 1 AS sales, quantile_cont(gap, 0.5) AS median_gap_days,
       CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY customerid HAVING count(gap) >= 1
"""


def customer_reorder_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with two or more dated sales: days between consecutive sales
    (calendar days of ordering), their median and the longest gap.

    "Previous sale" comes from ``with_previous`` (one global ordered scan
    over customer, time and id, joined position to position) instead of a
    window partitioned by customer, which would put a customer holding a
    large share of all sales into a single task.  The median keeps one
    gap-to-count map per customer; gaps are whole days within the business
    period, so the map is small.
    """
    s = Tables(spark, data_dir).book_sales.where(F.col("ordered").isNotNull()).select(
        "id", "customerid", F.to_date("ordered").alias("day"), "ordered")
    paired = with_previous(s, ["customerid"], [("ordered", True), ("id", True)], ["day"])
    gaps = paired.where(F.col("prev_day").isNotNull()).select(
        "customerid", F.datediff("day", "prev_day").alias("gap"))
    return gaps.groupBy("customerid").agg(
        (F.count(F.lit(1)) + 1).alias("sales"),
        F.percentile(F.col("gap").cast("double"), 0.5).alias("median_gap_days"),
        F.max("gap").cast("int").alias("longest_gap_days"))
