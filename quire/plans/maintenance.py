"""Loading and validation jobs: typed bulk loads, extract restores, rule checks with quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.quality import broken_rules
from quire.session import dealt, run_dir
from quire.sources.tables import BOOKSHOP_TABLES, RENTAL_AND_RIDE_TABLES, SCHEMAS, Tables, table_path
from quire.sources.writers import load_tables


def _count_sql(tables) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in tables)


LOAD_BOOKSHOP_TABLES_SQL = _count_sql(BOOKSHOP_TABLES)


def load_bookshop_tables(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                         dest: str | None = None) -> DataFrame:
    """Read the seven bookshop files with their declared schemas, write each as a typed
    table under ``dest`` (``overwrite``, or ``ignore`` to keep a stored table) and
    report the rows each table holds."""
    out = dest or run_dir(spark, "load_bookshop_tables")
    sources = {name: table_path(data_dir, name) for name in BOOKSHOP_TABLES}
    return load_tables(spark, sources, SCHEMAS, out, mode)


RESTORE_RENTAL_AND_RIDE_EXTRACTS_SQL = _count_sql(RENTAL_AND_RIDE_TABLES)


def restore_rental_and_ride_extracts(spark: SparkSession, data_dir: str, mode: str = "overwrite",
                                     dest: str | None = None) -> DataFrame:
    """Restore the film-rental and ride extracts as typed tables and report their row counts."""
    out = dest or run_dir(spark, "restore_rental_and_ride_extracts")
    sources = {name: table_path(data_dir, name) for name in RENTAL_AND_RIDE_TABLES}
    return load_tables(spark, sources, SCHEMAS, out, mode)


VALIDATE_BOOKSHOP_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'sale_items' AS table_name, id AS row_id, 'quantity_not_null' AS rule FROM sale_items WHERE quantity IS NULL
  UNION ALL SELECT 'sale_items', id, 'quantity_positive' FROM sale_items WHERE quantity <= 0
  UNION ALL SELECT 'books', id, 'price_not_negative' FROM books WHERE price < 0
  UNION ALL SELECT 'authors', id, 'born_before_died' FROM authors WHERE born >= died)
"""


def bookshop_rules(t: Tables) -> dict[str, tuple[DataFrame, list]]:
    """Declared bookshop rules per table: (rows, [(column, rule, condition that must hold)])."""
    q = F.col("quantity")
    return {
        "sale_items": (dealt(t.sale_items, "id").dropDuplicates(["id"]),
                       [("quantity", "quantity_not_null", q.isNotNull()),
                        ("quantity", "quantity_positive", q > 0)]),
        "books": (t.books, [("price", "price_not_negative", F.col("price") >= 0)]),
        "authors": (t.authors, [("born", "born_before_died", F.col("born") < F.col("died"))]),
    }


def validate_bookshop_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row breaking a declared bookshop rule, as (table_name, row_id, rule).

    Each table is read and written once, as ``checked/<table>``: every row with
    the rules it breaks, in the partition ``part=clean`` or ``part=quarantine``.
    The report is read from the quarantined rows.
    """
    out = out_dir or run_dir(spark, "validate_bookshop_rows")
    found = []
    for table, (rows, rules) in bookshop_rules(Tables(spark, data_dir)).items():
        broken = rows.withColumn("broken", broken_rules(rules))
        checked = broken.withColumn("part", F.when(F.size("broken") > 0, "quarantine").otherwise("clean"))
        checked.write.mode("overwrite").partitionBy("part").parquet(f"{out}/checked/{table}")
        stored = spark.read.schema(checked.schema).parquet(f"{out}/checked/{table}")
        found.append(stored.where(F.col("part") == "quarantine").select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.inline("broken")))
    return reduce(DataFrame.unionByName, found).select("table_name", "row_id", "rule").distinct()
