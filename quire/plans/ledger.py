"""The sales ledger as a whole: numbered pages, totals that move from sale to sale, typical order sizes.

All three need every sale of the shop in one order.  They use the distributed
scans of ``quire.operators.ordered``, so no task ever holds the whole ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.numbers import int_div
from quire.operators.ordered import quantiles, row_numbers, sliding
from quire.session import run_dir
from quire.sources.tables import Tables

BY_TIME = [("ordered", True), ("id", True)]

# ---------------------------------------------------------------- moving totals

MOVING_SALE_TOTALS_SQL = """
SELECT id, ordered, total, CAST(sum(total) OVER w AS DECIMAL(22,2)) AS moving_total,
       CAST(count(*) OVER w AS INTEGER) AS sales_in_window
FROM book_sales WHERE ordered IS NOT NULL WINDOW w AS (ORDER BY ordered, id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def moving_sale_totals(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Each dated sale with the sum of the last ``n`` sales in the shop, itself included.

    Shows how order values move without waiting for a day to end.  A sale still
    without a total takes up a place but adds nothing.
    """
    sales = Tables(spark, data_dir).book_sales.where(F.col("ordered").isNotNull()).select("id", "ordered", "total")
    moving = {"moving_total": F.sum("total"), "sales_in_window": F.count(F.lit(1))}
    return sliding(sales, BY_TIME, moving, n).withColumn("sales_in_window", F.col("sales_in_window").cast("int"))


# ---------------------------------------------------------------- pages

PAGE_SALES_LEDGER_SQL = """
SELECT (n - 1) // 20 + 1 AS page, CAST((n - 1) % 20 + 1 AS INTEGER) AS position, id, customerid, ordered, total
FROM (SELECT *, row_number() OVER (ORDER BY ordered NULLS LAST, id) AS n FROM book_sales)
"""

PAGES_PER_VOLUME = 50_000


def write_ledger(sales: DataFrame, path: str, size: int, pages_per_volume: int = PAGES_PER_VOLUME) -> None:
    """Number ``sales`` by time into pages of ``size`` rows and store them, many pages to a volume.

    A volume is a folder, and its files are sorted by page, so a reader opens
    one folder and skips most of what lies in it.
    """
    before = F.col("_n") - 1
    page = int_div(before, F.lit(size))
    numbered = row_numbers(sales, BY_TIME, "_n").select(
        int_div(page, F.lit(pages_per_volume)).cast("int").alias("volume"), (page + 1).alias("page"),
        (before % size + 1).cast("int").alias("position"), "id", "customerid", "ordered", "total")
    numbered.sortWithinPartitions("volume", "page", "position").write.partitionBy("volume").parquet(path)


def ledger_page(spark: SparkSession, path: str, page: int, pages_per_volume: int = PAGES_PER_VOLUME) -> DataFrame:
    """One stored page in order; pages before it are not read."""
    volume = (page - 1) // pages_per_volume
    rows = spark.read.parquet(path).where((F.col("volume") == volume) & (F.col("page") == page))
    return rows.drop("volume").orderBy("position")


def page_sales_ledger(spark: SparkSession, data_dir: str, size: int = 20, path: str | None = None) -> DataFrame:
    """Split all sales into numbered pages, earliest first and undated ones last, and return the stored ledger.

    ``path`` names a new folder for it; ``ledger_page`` then opens any page directly.
    """
    path = path or f"{run_dir(spark, 'page_sales_ledger')}/ledger"
    write_ledger(Tables(spark, data_dir).book_sales, path, size)
    return spark.read.parquet(path).drop("volume")


# ---------------------------------------------------------------- typical order size

SALE_TOTAL_QUARTILES_SQL = """
WITH s AS (SELECT strftime(ordered, '%Y') AS y, CAST(total AS DOUBLE) AS t FROM book_sales WHERE total IS NOT NULL)
SELECT y AS period, count(*) AS sales, quantile_cont(t, 0.25) AS lower_quartile, quantile_cont(t, 0.5) AS median,
       quantile_cont(t, 0.75) AS upper_quartile FROM s WHERE y IS NOT NULL GROUP BY y
UNION ALL SELECT 'all', count(*), quantile_cont(t, 0.25), quantile_cont(t, 0.5), quantile_cont(t, 0.75) FROM s
"""


def sale_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and quartiles of sale totals for each year of ordering, and for all sales with a total.

    Sales are counted by year and total first; the overall figures come from these counts.
    """
    sales = Tables(spark, data_dir).book_sales.where(F.col("total").isNotNull())
    yearly = sales.groupBy(F.date_format("ordered", "yyyy").alias("period"), "total").agg(F.count(F.lit(1)).alias("n"))
    overall = yearly.groupBy("total").agg(F.sum("n").alias("n")).select(F.lit("all").alias("period"), "total", "n")
    found = quantiles(yearly.where(F.col("period").isNotNull()).unionByName(overall), "period", "total", "n")
    always = spark.range(1).select(F.lit("all").alias("period"))  # also when no sale has a total
    return found.join(always, "period", "full").select(
        "period", F.coalesce("rows", F.lit(0)).alias("sales"), F.col("q1").alias("lower_quartile"), F.col("q2").alias("median"),
        F.col("q3").alias("upper_quartile"))
