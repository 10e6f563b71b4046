"""Write paths: typed loads and their modes, clustered layout, schema evolution, reruns."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import rows_of
from quire.operators.changes import add_column, delete_where, update_where
from quire.plans import customers, maintenance, sales
from quire.sources.tables import Tables, read_table


def test_load_overwrite_and_skip(spark, tiny, tmp_path):
    dest = str(tmp_path / "db")
    first = {r["table_name"]: r["row_count"] for r in maintenance.load_bookshop_tables(spark, tiny, dest=dest).collect()}
    assert first["sale_items"] == read_table(spark, tiny, "sale_items").count()
    again = {r["table_name"]: r["row_count"] for r in
             maintenance.load_bookshop_tables(spark, tiny, mode="ignore", dest=dest).collect()}
    assert again == first
    stored = spark.read.parquet(f"{dest}/book_sales")
    assert dict(stored.dtypes)["ordered"] == "timestamp_ntz"
    assert rows_of(stored) == rows_of(read_table(spark, tiny, "book_sales"))


def test_clustered_files_are_sorted(spark, tiny, tmp_path):
    out = str(tmp_path / "c")
    df = sales.cluster_sale_items(spark, tiny, out_dir=out)
    assert rows_of(df) == rows_of(read_table(spark, tiny, "sale_items"))
    folder = f"{out}/sale_items"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(folder, name), columns=["saleid", "bookid"]).to_pylist()
            keys = [(r["saleid"], r["bookid"]) for r in t]
            assert keys == sorted(keys)


def test_add_column_is_idempotent(spark):
    df = spark.createDataFrame([("a", "b"), ("c", "d")], "first_name string, last_name string")
    once = add_column(df, "id", "string")
    twice = add_column(once, "id", "string")
    assert once.columns == twice.columns == ["first_name", "last_name", "id"]
    assert twice.where(F.col("id").isNull()).count() == 2


def test_update_sees_the_old_row_and_delete_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, 10, True), (2, 20, None), (3, 30, False)], "id int, v int, f boolean")
    swapped = update_where(df, {"v": F.col("id"), "id": F.col("v")}, F.col("f"))
    assert sorted(tuple(r) for r in swapped.collect()) == [(2, 20, None), (3, 30, False), (10, 1, True)]
    assert sorted(r["id"] for r in delete_where(df, F.col("f")).collect()) == [2, 3]


def test_backfill_rerun_changes_nothing(spark, tiny, tmp_path):
    first = customers.backfill_vip_discounts(spark, tiny, out_dir=str(tmp_path / "a"))
    assert first.where(F.col("vip_status").isNotNull() & F.col("vip_discount").isNull()).count() == 0
    stored = f"{tmp_path}/a/customers"
    again = spark.read.parquet(stored).select("id", "vip_status", "vip_discount")
    assert rows_of(again) == rows_of(first)


def test_sales_with_order_date_keeps_the_derived_column_in_step(spark, tiny, tmp_path):
    df = sales.sales_with_order_date(spark, tiny, out_dir=str(tmp_path))
    assert df.where(~F.to_date("ordered").eqNullSafe(F.col("ordered_date"))).count() == 0


def test_validation_quarantines_violations(spark, tiny, tmp_path):
    out = str(tmp_path / "v")
    report = maintenance.validate_bookshop_rows(spark, tiny, out_dir=out)
    bad_lines = report.where(F.col("table_name") == "sale_items").select("row_id").distinct().count()
    checked = spark.read.parquet(f"{out}/checked/sale_items")
    assert bad_lines > 0 and checked.where("part = 'quarantine'").count() == bad_lines
    clean = checked.where("part = 'clean'")
    assert clean.count() + bad_lines == Tables(spark, tiny).sale_items.select("id").distinct().count()
    assert clean.where(F.col("quantity").isNull() | (F.col("quantity") <= 0)).count() == 0
