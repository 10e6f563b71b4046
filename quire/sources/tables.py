"""Declared schemas of the bookshop, film-rental and ride tables, and typed reads.

Schemas are fixed and declared, never inferred: every read passes the schema
so the Parquet scan prunes columns and pushes filters without a footer-driven
inference pass over thousands of files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Declared column names and types of each table, in stored column order.
SCHEMAS: dict[str, str] = {
    "countries": (
        "id string, name string, fullname string, localname string, capital string, "
        "continent string, alpha3 string, numeric3 string, tld string, phone_prefix string, "
        "currency string, area int, population int"
    ),
    "towns": "id bigint, name string, state string, postcode string, countryid string",
    "films": (
        "film_id bigint, title string, length int, rental_duration int, "
        "rental_rate decimal(4,2), category_id bigint, category string"
    ),
    "shop_customers": (
        "id bigint, email string, givenname string, familyname string, street string, "
        "town string, state string, postcode string, dob date, phone string, spam boolean, "
        "height decimal(4,1), vip_status int, vip_discount decimal(3,2), registered timestamp_ntz"
    ),
    "authors": (
        "id bigint, givenname string, othernames string, familyname string, born date, "
        "died date, gender string, home string"
    ),
    "books": (
        "id bigint, authorid bigint, title string, published int, price decimal(5,2), "
        "genres string"
    ),
    "book_sales": (
        "id bigint, customerid bigint, ordered timestamp_ntz, shipped date, total decimal(12,2)"
    ),
    "sale_items": (
        "id bigint, saleid bigint, bookid bigint, quantity int, price decimal(12,2)"
    ),
    "employees": (
        "id bigint, givenname string, familyname string, phone string, supervisorid bigint"
    ),
    "riders": (
        "id bigint, role string, first_name string, last_name string, national_id string"
    ),
    "ride_events": (
        "ride_id bigint, passenger_id bigint, driver_id bigint, event_name string, "
        "created_at timestamp_ntz"
    ),
    "rentals": (
        "rental_id bigint, inventory_id bigint, film_id bigint, store_id bigint, "
        "staff_id bigint, customer_id bigint, rental_date timestamp_ntz, "
        "return_date timestamp_ntz, amount decimal(5,2), payment_date timestamp_ntz, "
        "changed_at timestamp_ntz"
    ),
}

BOOKSHOP_TABLES = (
    "countries", "towns", "shop_customers", "authors", "books", "book_sales", "sale_items",
)
RENTAL_AND_RIDE_TABLES = ("films", "rentals", "riders", "ride_events", "employees")


def column_names(name: str) -> list[str]:
    """Declared column names of a table, in order (commas inside type parentheses ignored)."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None where nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class Tables:
    """Lazy accessor: ``Tables(spark, d).book_sales`` reads that table typed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
